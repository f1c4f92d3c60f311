SELECT account_id,
       sum(if(type = 'credit', amount, NULL))::DECIMAL(28, 2) AS credits,
       sum(if(type = 'debit', amount, NULL))::DECIMAL(28, 2) AS debits
FROM account_transactions
GROUP BY ALL
