WITH merged AS (
    SELECT account_id, coalesce(amount, 0) AS amount, status = 'active' AS is_active,
           CASE type WHEN 'credit' THEN 'in' WHEN 'debit' THEN 'out' ELSE 'other' END AS side
    FROM (SELECT DISTINCT * FROM account_transactions)
    UNION ALL
    SELECT account_id, coalesce(amount, 0), status = 'activa',
           CASE type WHEN 'credito' THEN 'in' WHEN 'debito' THEN 'out' ELSE 'other' END
    FROM (SELECT DISTINCT * FROM partner_transactions)
)
SELECT account_id, count(*) AS txn_count, count(*) FILTER (is_active) AS active_count,
       sum(if(side = 'in', amount, 0))::DECIMAL(28, 2) AS total_credits,
       sum(if(side = 'out', amount, 0))::DECIMAL(28, 2) AS total_debits,
       count(*) FILTER (side = 'other') AS other_count,
       sum(if(side = 'other', amount, 0))::DECIMAL(28, 2) AS other_total,
       (total_credits - total_debits - other_total)::DECIMAL(28, 2) AS balance
FROM merged
GROUP BY account_id
