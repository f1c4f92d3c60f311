SELECT id, name,
       (SELECT max(t.created_at) FROM account_transactions t WHERE t.account_id = a.id)
           AS last_transaction_at
FROM accounts a
WHERE NOT EXISTS (
    FROM account_transactions t
    WHERE t.account_id = a.id AND t.created_at >= TIMESTAMP '2026-03-31' - INTERVAL 30 DAYS
)
