SELECT id, account_id, if(type = 'credit', amount, -amount) AS signed_amount
FROM account_transactions
