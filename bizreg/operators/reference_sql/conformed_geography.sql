-- layered
WITH keyed AS (SELECT *, md5(concat_ws('|', coalesce(CAST(state_code AS VARCHAR), ''), coalesce(CAST(district_code AS VARCHAR), ''), coalesce(pincode, ''))) AS geo_key
  FROM silver),
grouped AS (SELECT *, coalesce('s' || state_code, geo_key) AS sg, coalesce('d' || state_code || ' ' || district_code, geo_key) AS dg FROM keyed),
states AS (SELECT sg, state_name FROM grouped WHERE state_name <> '' GROUP BY sg, state_name
  QUALIFY row_number() OVER (PARTITION BY sg ORDER BY count(*) DESC, state_name) = 1),
districts AS (SELECT dg, district_name FROM grouped WHERE district_name <> '' GROUP BY dg, district_name
  QUALIFY row_number() OVER (PARTITION BY dg ORDER BY count(*) DESC, district_name) = 1),
placed AS (SELECT enterprise_key, geo_key, s.state_name, d.district_name FROM grouped g LEFT JOIN states s ON g.sg = s.sg LEFT JOIN districts d ON g.dg = d.dg)
SELECT * FROM placed
