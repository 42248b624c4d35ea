-- layered
, monthly AS (
  SELECT state_name, strftime(registration_date, '%Y-%m') AS period, count(*) AS value
  FROM dim_enterprise
  WHERE state_name IS NOT NULL AND registration_date >= CAST(DATE '2026-11-15' - INTERVAL 24 MONTH AS DATE)
  GROUP BY 1, 2
),
pts AS (SELECT state_name, period, CAST(value AS DOUBLE) AS y,
               CAST(row_number() OVER (PARTITION BY state_name ORDER BY period) - 1 AS DOUBLE) AS x FROM monthly),
fit AS (SELECT state_name, count(*) AS n, avg(x) AS mx, avg(y) AS my, max(period) AS last_period
        FROM pts GROUP BY state_name),
fit2 AS (
  SELECT f.state_name, f.n, f.mx, f.my, f.last_period,
         coalesce(sum((p.x - f.mx) * (p.y - f.my)) / nullif(sum((p.x - f.mx) * (p.x - f.mx)), 0), 0) AS b
  FROM pts p JOIN fit f ON p.state_name = f.state_name GROUP BY f.state_name, f.n, f.mx, f.my, f.last_period
)
SELECT state_name, strftime(CAST(last_period || '-01' AS DATE) + to_months(CAST(i AS INTEGER)), '%Y-%m') AS period,
       CAST(round_even(greatest(0, (my - b * mx) + b * (n - 1 + i)), 0) AS BIGINT) AS value
FROM fit2, range(1, 4) t(i)
