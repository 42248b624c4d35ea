-- layered
, shared AS (
  SELECT geo_key, count(*) AS geography_rows,
         list_sort(list_distinct(list(state_name) FILTER (WHERE state_name IS NOT NULL))) AS state_names,
         list_sort(list_distinct(list(district_name) FILTER (WHERE district_name IS NOT NULL))) AS district_names
  FROM geography GROUP BY geo_key HAVING count(*) >= 2
)
SELECT s.geo_key, s.geography_rows, s.state_names, s.district_names,
       (SELECT count(*) FROM fact f WHERE f.geo_key = s.geo_key) AS fact_rows,
       (SELECT count(DISTINCT enterprise_key) FROM fact f WHERE f.geo_key = s.geo_key) AS enterprises
FROM shared s
