-- layered
, monthly AS (
  SELECT strftime(registration_date, '%Y-%m') AS period, count(*) AS value
  FROM dim_enterprise WHERE registration_date >= CAST(DATE '2026-11-15' - INTERVAL 24 MONTH AS DATE)
  GROUP BY 1
),
pts AS (SELECT period, CAST(value AS DOUBLE) AS y,
               CAST(row_number() OVER (ORDER BY period) - 1 AS DOUBLE) AS x FROM monthly),
fit AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, max(period) AS last_period FROM pts),
fit2 AS (
  SELECT f.n, f.mx, f.my, f.last_period,
         coalesce(sum((p.x - f.mx) * (p.y - f.my)) / nullif(sum((p.x - f.mx) * (p.x - f.mx)), 0), 0) AS b
  FROM pts p, fit f GROUP BY f.n, f.mx, f.my, f.last_period
),
ranked AS (SELECT *, row_number() OVER (ORDER BY period DESC) AS rn FROM monthly),
two AS (SELECT max(CASE WHEN rn = 1 THEN period END) AS p1, max(CASE WHEN rn = 2 THEN period END) AS p2,
               max(CASE WHEN rn = 1 THEN value END) AS v1, max(CASE WHEN rn = 2 THEN value END) AS v2
        FROM ranked WHERE rn <= 2),
mom AS (SELECT round_even(CAST(v1 - v2 AS DOUBLE) / v2 * 100, 1) AS mom_change_pct FROM two),
forecast AS (SELECT strftime(CAST(last_period || '-01' AS DATE) + to_months(CAST(i AS INTEGER)), '%Y-%m') AS period,
       CAST(round_even(greatest(0, (my - b * mx) + b * (n - 1 + i)), 0) AS BIGINT) AS value
FROM fit2, range(1, 4) t(i))
SELECT 'history' AS kind, period, value, (SELECT mom_change_pct FROM mom) AS mom_change_pct FROM monthly
UNION ALL
SELECT 'forecast', period, value, (SELECT mom_change_pct FROM mom) FROM forecast

