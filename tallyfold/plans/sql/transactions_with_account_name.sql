SELECT name, amount, t.created_at
FROM account_transactions t JOIN accounts a ON a.id = t.account_id
