-- The quotient is rounded in whole millionths, because DuckDB divides decimals as doubles.
SELECT id, coalesce(amount, 0) AS amount_or_zero,
       (sign(amount) * sign(quantity) * ((2 * millionths + units) // (2 * units)) * 0.000001)
           ::DECIMAL(22, 6) AS unit_amount
FROM (
    SELECT *, (abs(amount)::DECIMAL(28, 2) * 1000000)::HUGEINT AS millionths,
           nullif(abs(quantity::HUGEINT), 0) AS units
    FROM account_transactions
)
