SELECT DISTINCT * FROM account_transactions
