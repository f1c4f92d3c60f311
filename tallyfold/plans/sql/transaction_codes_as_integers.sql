SELECT id, code,
       try_cast(regexp_extract(code, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)
           AS code_value,
       code IS NOT NULL AND code_value IS NULL AS malformed
FROM account_transactions
