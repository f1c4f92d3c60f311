SELECT account_id, count(*) AS txn_count,
       count(*) FILTER (recorded_at >= TIMESTAMP '2026-02-01') AS added_count,
       count(*) FILTER (created_at > TIMESTAMP '2026-01-01') AS recent_count,
       first(id ORDER BY created_at DESC NULLS FIRST, id DESC) AS latest_id,
       first(created_at ORDER BY created_at DESC NULLS FIRST, id DESC) AS latest_at
FROM account_transactions
GROUP BY account_id
