WITH postings AS (
    WITH RECURSIVE nodes(id, json_path, node) AS (
        SELECT id, '$', metadata::JSON FROM account_transactions WHERE json_valid(metadata)
        UNION ALL
        SELECT id, json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
               unnest(if(json_type(node) = 'OBJECT', node -> '$.*', node -> '$[*]'))
        FROM nodes
    )
    SELECT DISTINCT id, json_path,
           CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
           if(json_type(node) = 'DOUBLE',
              rtrim(rtrim((node ->> '$')::DECIMAL(38, 15)::VARCHAR, '0'), '.'),
              coalesce(node ->> '$', 'null')) AS value
    FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
), first_delivery AS (
    SELECT id FROM account_transactions WHERE recorded_at < TIMESTAMP '2026-02-01'
)
SELECT json_path, kind, value, count(*) AS txn_count,
       count(*) FILTER (id NOT IN (FROM first_delivery)) AS added_count
FROM postings
GROUP BY ALL
