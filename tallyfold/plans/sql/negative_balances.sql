SELECT account_id, sum(if(type = 'credit', amount, -amount))::DECIMAL(28, 2) AS balance
FROM account_transactions
GROUP BY ALL
HAVING balance < 0
