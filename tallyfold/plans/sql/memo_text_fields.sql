SELECT id, trim(memo, ' ') AS trimmed, length(memo) AS char_count, left(memo, 3) AS prefix,
       memo || ' concatenado' AS appended
FROM account_transactions
