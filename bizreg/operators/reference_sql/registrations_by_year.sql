-- layered
, yearly AS (SELECT CAST(year(registration_date) AS INTEGER) AS year, count(*) AS value
             FROM dim_enterprise WHERE registration_date IS NOT NULL GROUP BY 1)
SELECT year, value,
       round_even(CAST(value - lag(value) OVER (ORDER BY year) AS DOUBLE) / lag(value) OVER (ORDER BY year) * 100, 1)
         AS yoy_change_pct
FROM yearly
