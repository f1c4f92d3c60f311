SELECT c.id, c.name, industry, count(*) FILTER (balance < 0) AS negative_accounts
FROM accounts JOIN companies c ON c.id = company_id
GROUP BY ALL
