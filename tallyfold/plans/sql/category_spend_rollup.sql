WITH RECURSIVE chains(category, chain) AS (
    SELECT id, [id] FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT id, list_prepend(id, chain) FROM chains JOIN categories ON parent_id = category
), spend AS (
    SELECT category, t.id, amount FROM account_transactions t JOIN customers c ON c.id = account_id
)
SELECT category_id,
       coalesce(sum(amount) FILTER (category = category_id), 0)::DECIMAL(28, 2) AS own_total,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS subtree_total, count(id) AS subtree_count
FROM (SELECT category, unnest(chain) AS category_id FROM chains) LEFT JOIN spend USING (category)
GROUP BY category_id
