SELECT row_number() OVER (ORDER BY created_at NULLS LAST, id) AS line_number,
       id, account_id, type, amount, created_at
FROM account_transactions
