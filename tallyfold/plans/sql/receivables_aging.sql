WITH pending AS (
    SELECT user_id, TIMESTAMP '2026-03-31' - created_at AS age,
           amount - (
               SELECT coalesce(sum(p.amount), 0)
               FROM (SELECT DISTINCT * FROM payments) p
               WHERE p.invoice_id = i.id AND p.created_at < TIMESTAMP '2026-03-31'
           ) AS owed,
           (age > INTERVAL 30 DAYS)::INT + (age > INTERVAL 60 DAYS)::INT
               + (age > INTERVAL 90 DAYS)::INT AS band
    FROM invoices i
    WHERE status = 'pending' AND created_at < TIMESTAMP '2026-03-31'
)
SELECT user_id, count(*) AS open_count,
       sum(if(band = 0, owed, 0))::DECIMAL(28, 2) AS days_0_30,
       sum(if(band = 1, owed, 0))::DECIMAL(28, 2) AS days_30_60,
       sum(if(band = 2, owed, 0))::DECIMAL(28, 2) AS days_60_90,
       sum(if(band = 3, owed, 0))::DECIMAL(28, 2) AS days_over_90
FROM pending
WHERE owed > 0
GROUP BY ALL
