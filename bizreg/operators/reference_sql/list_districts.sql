-- layered
, largest AS (
  SELECT state_name FROM dim_enterprise WHERE state_name IS NOT NULL
  GROUP BY state_name ORDER BY count(*) DESC, state_name LIMIT 1
)
SELECT DISTINCT district_name FROM geography
WHERE state_name = (SELECT state_name FROM largest) AND district_name IS NOT NULL
ORDER BY district_name
