WITH lines AS (
    SELECT *, unnest(document -> '$.lines[*]') AS line
    FROM (SELECT *, if(json_valid(metadata), metadata, NULL) AS document FROM account_transactions)
)
SELECT DISTINCT id, account_id, amount, created_at
FROM lines
WHERE (document -> '$.device.trusted')::VARCHAR = 'true'
  AND (line -> '$.unit')::VARCHAR = '"box"'
  AND try_cast((line -> '$.qty')::VARCHAR AS DOUBLE) = 2
