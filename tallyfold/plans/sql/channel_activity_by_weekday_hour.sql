SELECT if(json_type(document, '$.channel') = 'VARCHAR', document ->> '$.channel', NULL) AS channel,
       dayofweek(created_at) AS day_of_week, hour(created_at) AS hour,
       count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total
FROM (SELECT *, if(json_valid(metadata), metadata, NULL) AS document FROM account_transactions)
WHERE created_at IS NOT NULL
GROUP BY ALL
