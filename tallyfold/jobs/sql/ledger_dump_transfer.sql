-- A line has eleven tabs. Null takes two bytes, and so does each escaped character.
SELECT *, (11 + list_sum([
    coalesce(strlen(regexp_replace(field, '[\\\t\n\r]', '..', 'g')), 2)
    FOR field IN [
        id, account_id, customer_id, amount::VARCHAR, type, status, quantity::VARCHAR, memo, code,
        metadata, strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'),
        strftime(recorded_at, '%Y-%m-%d %H:%M:%S.%f')
    ]
]))::BIGINT AS line_bytes
FROM account_transactions
