-- layered
WITH found AS (
  SELECT s.search, s.requested, count(f.enterprise_key) AS total
  FROM (VALUES ('name', 1), ('wildcard', 7), ('state', 2), ('code', 1)) s (search, requested)
  LEFT JOIN standard_searches f ON f.search = s.search GROUP BY ALL
),
paged AS (SELECT *, greatest(1, CAST(ceil(total / 20.0) AS BIGINT)) AS total_pages FROM found),
clamped AS (SELECT *, least(requested, total_pages) AS page FROM paged)
SELECT search, total, total_pages, page, CAST(20 AS INTEGER) AS page_size, page < total_pages AS has_next, page > 1 AS has_prev
FROM clamped
