WITH RECURSIVE above(id, ancestor) AS (
    SELECT id, parent_id FROM categories
    UNION
    SELECT above.id, parent_id FROM above JOIN categories ON categories.id = ancestor
), looped AS (
    SELECT id FROM above WHERE id = ancestor
)
SELECT id, 'missing_parent' AS reason, ancestor AS cause_id
FROM above
WHERE ancestor NOT IN (SELECT id FROM categories)
UNION ALL
SELECT id, if(bool_or(id = ancestor), 'on_loop', 'under_loop'), min(ancestor)
FROM above
WHERE ancestor IN (FROM looped)
GROUP BY id
