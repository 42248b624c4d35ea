-- layered
SELECT state_name, district_name, strftime(registration_date, '%Y-%m') AS period, count(*) AS value
FROM dim_enterprise WHERE registration_date >= DATE '2024-11-15' GROUP BY ALL
