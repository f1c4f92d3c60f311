WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, amount, created_at::DATE) AS repeat
    FROM account_transactions
), usage AS (
    SELECT account_id, count(*) AS txn_count, max(created_at) AS last_at,
           sum(amount) FILTER (type = 'credit') AS credits,
           sum(amount) FILTER (type = 'debit') AS debits,
           count(*) FILTER (repeat = 2) AS repeated
    FROM numbered
    GROUP BY account_id
)
SELECT coalesce(account_id, id) AS account_id, id IS NOT NULL AS known, name, status,
       coalesce(txn_count, 0) AS txn_count,
       coalesce(credits, 0)::DECIMAL(28, 2) AS total_credits,
       coalesce(debits, 0)::DECIMAL(28, 2) AS total_debits,
       (total_credits - total_debits)::DECIMAL(28, 2) AS balance,
       coalesce(repeated, 0) AS duplicate_groups, last_at AS last_transaction_at,
       coalesce(last_at < TIMESTAMP '2026-03-31' - INTERVAL 30 DAYS, true) AS inactive
FROM usage FULL JOIN accounts ON account_id = id
