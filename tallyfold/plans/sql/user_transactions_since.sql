SELECT u.name, number, amount
FROM account_transactions t
JOIN accounts a ON a.id = t.account_id
JOIN app_users u ON u.id = a.user_id
WHERE t.created_at >= TIMESTAMP '2026-01-01'
