WITH uses AS (
    SELECT account_id, created_at,
           created_at > lag(created_at) OVER in_order + INTERVAL 30 DAYS AS follows_pause
    FROM account_transactions
    WHERE account_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY created_at)
), numbered AS (
    SELECT *,
           count(*) FILTER (follows_pause) OVER (PARTITION BY account_id ORDER BY created_at)
               AS spell
    FROM uses
)
SELECT account_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS txn_count
FROM numbered
GROUP BY account_id, spell
