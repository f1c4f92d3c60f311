WITH totals AS (
    SELECT account_id AS id, sum(if(type = 'credit', amount, -amount)) AS signed_sum
    FROM account_transactions
    GROUP BY ALL
)
SELECT name, signed_sum::DECIMAL(28, 2) AS balance
FROM totals JOIN accounts USING (id)
WHERE status = 'active' AND signed_sum < 0
ORDER BY signed_sum
