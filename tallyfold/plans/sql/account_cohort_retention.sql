WITH cohorts AS (
    SELECT account_id, date_trunc('month', min(created_at))::TIMESTAMP AS cohort
    FROM account_transactions
    WHERE account_id IS NOT NULL
    GROUP BY ALL
), sizes AS (
    SELECT cohort, count(*) AS cohort_accounts FROM cohorts GROUP BY ALL
)
SELECT cohort, date_diff('month', cohort, created_at) AS months_later,
       count(DISTINCT account_id) AS used_accounts, cohort_accounts
FROM account_transactions JOIN cohorts USING (account_id) JOIN sizes USING (cohort)
WHERE created_at IS NOT NULL
GROUP BY ALL
