WITH totals AS (
    SELECT account_id AS id,
           sum(if(type = 'credit', amount, 0))::DECIMAL(28, 2) AS total_credits,
           sum(if(type = 'debit', amount, 0))::DECIMAL(28, 2) AS total_debits,
           count(*) AS txn_count
    FROM account_transactions
    GROUP BY ALL
)
SELECT name, total_credits, total_debits,
       (total_credits - total_debits)::DECIMAL(28, 2) AS balance, txn_count
FROM totals JOIN accounts USING (id)
WHERE status = 'active'
QUALIFY dense_rank() OVER (ORDER BY total_credits - total_debits DESC NULLS FIRST) <= 5
