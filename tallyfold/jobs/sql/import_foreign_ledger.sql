WITH mapped AS (
    SELECT 'accounts' AS table_name, c_custkey::VARCHAR AS id, NULL AS account_id,
           c_acctbal AS raw, NULL AS created_at, true AS is_dated
    FROM customer
    UNION ALL
    SELECT 'account_transactions', o_orderkey::VARCHAR, o_custkey::VARCHAR,
           o_totalprice, o_orderdate, o_orderdate IS NOT NULL
    FROM orders
)
SELECT table_name, id, account_id,
       try_cast(regexp_extract(raw::VARCHAR, '^-?[0-9]+\.[0-9]{1,2}$') AS DECIMAL(18, 2)) AS money,
       created_at,
       if(is_dated AND (raw IS NULL OR money IS NOT NULL), 'loaded', 'quarantined') AS outcome
FROM mapped
