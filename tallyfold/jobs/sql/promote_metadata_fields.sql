WITH raw AS (
    SELECT id, document -> '$.ref' AS r, document -> '$.attempt' AS a, document -> '$."fx.rate"' AS f
    FROM (SELECT DISTINCT id, if(json_valid(metadata), metadata, NULL) AS document
          FROM account_transactions)
), numbers AS (
    SELECT *, if(json_type(a) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), a ->> '$', NULL) AS a_number,
           if(json_type(f) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), f ->> '$', NULL) AS f_number
    FROM raw
)
SELECT id, if(json_type(r) = 'VARCHAR', r ->> '$', NULL) AS ref,
       if(a_number::DOUBLE = floor(a_number::DOUBLE), try_cast(a_number AS INTEGER), NULL) AS attempt,
       try_cast(f_number AS DECIMAL(18, 4)) AS fx_rate,
       ((r ->> '$') IS NOT NULL AND ref IS NULL)::BIGINT
       + ((a ->> '$') IS NOT NULL AND attempt IS NULL)::BIGINT
       + ((f ->> '$') IS NOT NULL AND fx_rate IS NULL)::BIGINT AS misfit_count
FROM numbers
