SELECT * FROM account_transactions WHERE account_id = 'ABC'
