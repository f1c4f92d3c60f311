-- Which companies did break the high-debits rule in the 30 held-out days.
SELECT company_id,
       coalesce(sum(amount * CASE type WHEN 'debit' THEN 1 WHEN 'credit' THEN -2 END
           ::DECIMAL(20, 0)) > 0, false)
FROM accounts a LEFT JOIN account_transactions t
  ON t.account_id = a.id AND t.created_at::DATE BETWEEN '2026-03-01' AND '2026-03-30'
WHERE company_id IN (SELECT id FROM companies)
GROUP BY company_id
