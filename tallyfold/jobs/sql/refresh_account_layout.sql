SELECT account_id, count(*) AS txn_count,
       count(*) FILTER (recorded_at >= split) AS added_count,
       count(*) FILTER (recorded_at >= split AND created_at < split) AS late_count
FROM (SELECT *, TIMESTAMP '2026-03-01' AS split FROM account_transactions)
GROUP BY account_id
