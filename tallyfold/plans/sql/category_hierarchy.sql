WITH RECURSIVE levels(id, level) AS (
    SELECT id, 0::BIGINT FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, level + 1 FROM levels JOIN categories child ON child.parent_id = levels.id
)
FROM categories JOIN levels USING (id)
ORDER BY level, name NULLS LAST
