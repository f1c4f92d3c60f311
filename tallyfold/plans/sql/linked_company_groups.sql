WITH RECURSIVE holdings AS (
    SELECT DISTINCT company_id, user_id FROM accounts WHERE company_id IN (SELECT id FROM companies)
), members(company_id, group_id) USING KEY (company_id) AS (
    SELECT id, id FROM companies
    UNION ALL
    SELECT target.company_id, min(changed.group_id)
    FROM members changed
    JOIN holdings source ON source.company_id = changed.company_id
    JOIN holdings target ON target.user_id = source.user_id
    JOIN recurring.members so_far ON so_far.company_id = target.company_id
    WHERE changed.group_id < so_far.group_id
    GROUP BY target.company_id
), overdrawn AS (
    SELECT company_id, count(*) AS negative_accounts FROM accounts WHERE balance < 0 GROUP BY ALL
)
SELECT company_id, group_id, count(*) OVER same_group AS group_size,
       coalesce(sum(negative_accounts) OVER same_group, 0)::BIGINT AS group_negative_accounts
FROM members LEFT JOIN overdrawn USING (company_id)
WINDOW same_group AS (PARTITION BY group_id)
