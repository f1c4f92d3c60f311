SELECT account_id,
       sum(if(type = 'credit', amount, 0))::DECIMAL(28, 2) AS total_credits,
       sum(if(type = 'debit', amount, 0))::DECIMAL(28, 2) AS total_debits,
       sum(if(type = 'credit', amount, -amount))::DECIMAL(28, 2) AS balance
FROM account_transactions
GROUP BY ALL
