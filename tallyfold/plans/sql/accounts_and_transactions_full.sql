SELECT name, amount
FROM account_transactions t FULL JOIN accounts a ON a.id = t.account_id
