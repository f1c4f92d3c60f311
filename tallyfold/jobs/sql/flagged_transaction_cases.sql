WITH ledger AS (
    SELECT DISTINCT *, (if(json_valid(metadata), metadata, NULL) -> '$.tags[*]')::VARCHAR[] AS tags
    FROM account_transactions
)
SELECT f.id, f.account_id, f.amount, f.created_at, count(h.id) AS prior_count,
       coalesce(sum(h.amount) FILTER (h.type = 'credit'), 0)::DECIMAL(28, 2) AS prior_credits,
       coalesce(sum(h.amount) FILTER (h.type = 'debit'), 0)::DECIMAL(28, 2) AS prior_debits,
       first(h.id ORDER BY h.created_at DESC, h.id DESC) AS previous_id
FROM ledger f
LEFT JOIN ledger h
  ON h.account_id = f.account_id
 AND h.created_at >= f.created_at - INTERVAL 7 DAYS AND h.created_at < f.created_at
WHERE list_has_all(f.tags, ['"review"', '"foreign"'])
GROUP BY ALL
