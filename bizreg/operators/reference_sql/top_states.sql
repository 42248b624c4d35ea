-- layered
SELECT state_name AS label, count(*) AS value
FROM dim_enterprise WHERE state_name IS NOT NULL
GROUP BY state_name ORDER BY value DESC, label ASC LIMIT 10
