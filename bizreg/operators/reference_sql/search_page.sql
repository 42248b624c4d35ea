-- layered
WITH found AS (
  SELECT s.search, s.requested, count(f.enterprise_key) AS total
  FROM (VALUES ('name', 1), ('wildcard', 7), ('state', 2), ('code', 1)) s (search, requested)
  LEFT JOIN standard_searches f ON f.search = s.search GROUP BY ALL
),
paged AS (SELECT *, greatest(1, CAST(ceil(total / 20.0) AS BIGINT)) AS total_pages FROM found),
clamped AS (SELECT *, least(requested, total_pages) AS page FROM paged),
placed AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY enterprise_name, enterprise_key) AS place FROM standard_searches)
SELECT p.search, enterprise_key, enterprise_name, communication_address, state_name, district_name, pincode, registration_date
FROM placed p JOIN clamped c ON p.search = c.search WHERE place > (page - 1) * 20 AND place <= page * 20
