-- layered
, monthly AS (
  SELECT strftime(registration_date, '%Y-%m') AS period, count(*) AS value
  FROM dim_enterprise WHERE registration_date >= CAST(DATE '2026-11-15' - INTERVAL 24 MONTH AS DATE)
  GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY period DESC) AS rn FROM monthly),
two AS (SELECT max(CASE WHEN rn = 1 THEN period END) AS p1, max(CASE WHEN rn = 2 THEN period END) AS p2,
               max(CASE WHEN rn = 1 THEN value END) AS v1, max(CASE WHEN rn = 2 THEN value END) AS v2
        FROM ranked WHERE rn <= 2)
SELECT CASE WHEN p2 IS NOT NULL THEN p1 END AS last_period, p2 AS prev_period,
       round_even(CAST(v1 - v2 AS DOUBLE) / v2 * 100, 1) AS mom_change_pct
FROM two
