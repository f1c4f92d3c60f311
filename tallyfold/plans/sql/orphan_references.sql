SELECT *, count(*) AS row_count
FROM (
    SELECT 'account_transactions' AS table_name, 'account_id' AS column_name,
           account_id AS missing_id
    FROM account_transactions ANTI JOIN accounts target ON target.id = account_id
    UNION ALL
    SELECT 'account_transactions', 'customer_id', customer_id
    FROM account_transactions ANTI JOIN customers target ON target.id = customer_id
    UNION ALL
    SELECT 'accounts', 'company_id', company_id
    FROM accounts ANTI JOIN companies target ON target.id = company_id
    UNION ALL
    SELECT 'accounts', 'user_id', user_id
    FROM accounts ANTI JOIN app_users target ON target.id = user_id
    UNION ALL
    SELECT 'invoices', 'user_id', user_id
    FROM invoices ANTI JOIN app_users target ON target.id = user_id
    UNION ALL
    SELECT 'payments', 'invoice_id', invoice_id
    FROM payments ANTI JOIN invoices target ON target.id = invoice_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
