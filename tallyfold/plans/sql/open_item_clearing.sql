WITH items AS (
    SELECT DISTINCT id, account_id, created_at, abs(amount) AS size,
           if(type = 'credit', amount, -amount) > 0 AS is_inflow
    FROM account_transactions
    WHERE account_id IS NOT NULL AND created_at IS NOT NULL AND amount <> 0
), placed AS (
    SELECT *, sum(size) OVER (PARTITION BY account_id, is_inflow ORDER BY created_at, id) AS high,
           high - size AS low
    FROM items
), pairs AS MATERIALIZED (
    SELECT i.account_id, i.id AS inflow_id, o.id AS outflow_id, i.created_at AS inflow_at,
           o.created_at AS outflow_at, least(i.high, o.high) - greatest(i.low, o.low) AS amount
    FROM placed i JOIN placed o ON i.account_id = o.account_id AND i.low < o.high AND o.low < i.high
    WHERE i.is_inflow AND NOT o.is_inflow
), cleared AS (
    SELECT id, sum(amount) AS used
    FROM (SELECT unnest([inflow_id, outflow_id]) AS id, amount FROM pairs)
    GROUP BY id
)
SELECT * REPLACE (amount::DECIMAL(18, 2) AS amount)
FROM (
    FROM pairs
    UNION ALL
    SELECT account_id, if(is_inflow, id, NULL), if(is_inflow, NULL, id),
           if(is_inflow, created_at, NULL), if(is_inflow, NULL, created_at), size - coalesce(used, 0)
    FROM items LEFT JOIN cleared USING (id)
    WHERE size > coalesce(used, 0)
)
