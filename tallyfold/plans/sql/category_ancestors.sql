WITH RECURSIVE chains(category_id, chain) AS (
    SELECT id, [id] FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT id, list_prepend(id, chain) FROM chains JOIN categories ON parent_id = category_id
)
SELECT category_id, unnest(chain) AS ancestor_id, unnest(range(len(chain))) AS distance,
       ancestor_id = chain[-1] AS is_root
FROM chains
