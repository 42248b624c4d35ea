-- layered
SELECT strftime(registration_date, '%Y-%m') AS period, count(*) AS value
FROM dim_enterprise WHERE registration_date >= CAST(DATE '2026-11-15' - INTERVAL 24 MONTH AS DATE)
GROUP BY 1
