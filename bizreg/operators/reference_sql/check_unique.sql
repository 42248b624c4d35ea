-- layered
SELECT 'silver_enterprises' AS table_name, 'enterprise_key' AS column_name, count(*) AS duplicate_values, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT enterprise_key, count(*) AS n FROM silver WHERE enterprise_key IS NOT NULL GROUP BY enterprise_key HAVING count(*) > 1)
UNION ALL
SELECT 'silver_activities' AS table_name, 'activity_key' AS column_name, count(*) AS duplicate_values, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT activity_key, count(*) AS n FROM activities WHERE activity_key IS NOT NULL GROUP BY activity_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_geography' AS table_name, 'geo_key' AS column_name, count(*) AS duplicate_values, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT geo_key, count(*) AS n FROM geography WHERE geo_key IS NOT NULL GROUP BY geo_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_nic_code' AS table_name, 'nic_key' AS column_name, count(*) AS duplicate_values, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT nic_key, count(*) AS n FROM nic WHERE nic_key IS NOT NULL GROUP BY nic_key HAVING count(*) > 1)
UNION ALL
SELECT 'dim_nic_code' AS table_name, 'nic_code' AS column_name, count(*) AS duplicate_values, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT nic_code, count(*) AS n FROM nic WHERE nic_code IS NOT NULL GROUP BY nic_code HAVING count(*) > 1)
UNION ALL
SELECT 'dim_enterprise' AS table_name, 'enterprise_key' AS column_name, count(*) AS duplicate_values, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT enterprise_key, count(*) AS n FROM dim_enterprise WHERE enterprise_key IS NOT NULL GROUP BY enterprise_key HAVING count(*) > 1)
UNION ALL
SELECT 'fct_registrations' AS table_name, 'registration_key' AS column_name, count(*) AS duplicate_values, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT registration_key, count(*) AS n FROM fact WHERE registration_key IS NOT NULL GROUP BY registration_key HAVING count(*) > 1)
