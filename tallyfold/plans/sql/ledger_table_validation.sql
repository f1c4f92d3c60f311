WITH money_rows AS (
    SELECT 'account_transactions' AS table_name, id, amount, created_at FROM account_transactions
    UNION ALL SELECT 'invoices', id, amount, created_at FROM invoices
    UNION ALL SELECT 'payments', id, amount, created_at FROM payments
), counts AS (
    SELECT table_name, count(id) AS total_rows, count(amount) AS amounts,
           count(created_at) AS times, count(DISTINCT id) AS ids
    FROM (VALUES ('account_transactions'), ('invoices'), ('payments')) names(table_name)
    LEFT JOIN money_rows USING (table_name)
    GROUP BY ALL
)
SELECT table_name, 'amount' AS column_name, 'missing' AS rule, total_rows - amounts AS bad_rows,
       total_rows
FROM counts
UNION ALL
SELECT table_name, 'created_at', 'missing', total_rows - times, total_rows FROM counts
UNION ALL
SELECT table_name, 'id', 'repeated', total_rows - ids, total_rows
FROM counts WHERE table_name <> 'invoices'
UNION ALL
SELECT 'accounts', 'status', 'unlisted',
       count(*) FILTER (status IS NULL OR status NOT IN ('active', 'inactive', 'suspended')),
       count(*)
FROM accounts
UNION ALL
SELECT 'account_transactions', 'type', 'unlisted',
       count(*) FILTER (type IS NULL OR type NOT IN ('credit', 'debit')), count(*)
FROM account_transactions
UNION ALL
SELECT 'invoices', 'status', 'unlisted',
       count(*) FILTER (status IS NULL OR status NOT IN ('paid', 'pending', 'cancelled')), count(*)
FROM invoices
