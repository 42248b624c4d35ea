-- layered
, yearly AS (SELECT state_name, CAST(year(registration_date) AS INTEGER) AS year, count(*) AS value
             FROM dim_enterprise WHERE registration_date IS NOT NULL AND state_name IS NOT NULL GROUP BY 1, 2)
SELECT state_name, year, value,
       round_even(CAST(value - lag(value) OVER w AS DOUBLE) / lag(value) OVER w * 100, 1) AS yoy_change_pct
FROM yearly WINDOW w AS (PARTITION BY state_name ORDER BY year)
