-- layered
SELECT 'silver_activities' AS child_table, 'enterprise_key' AS child_column, 'silver_enterprises' AS parent_table, count(*) AS orphan_rows, count(DISTINCT enterprise_key) AS orphan_values
FROM activities WHERE enterprise_key IS NOT NULL AND enterprise_key NOT IN (SELECT enterprise_key FROM silver WHERE enterprise_key IS NOT NULL)
UNION ALL
SELECT 'bridge_enterprise_activity' AS child_table, 'enterprise_key' AS child_column, 'dim_enterprise' AS parent_table, count(*) AS orphan_rows, count(DISTINCT enterprise_key) AS orphan_values
FROM bridge WHERE enterprise_key IS NOT NULL AND enterprise_key NOT IN (SELECT enterprise_key FROM dim_enterprise WHERE enterprise_key IS NOT NULL)
UNION ALL
SELECT 'fct_registrations' AS child_table, 'enterprise_key' AS child_column, 'dim_enterprise' AS parent_table, count(*) AS orphan_rows, count(DISTINCT enterprise_key) AS orphan_values
FROM fact WHERE enterprise_key IS NOT NULL AND enterprise_key NOT IN (SELECT enterprise_key FROM dim_enterprise WHERE enterprise_key IS NOT NULL)
UNION ALL
SELECT 'bridge_enterprise_activity' AS child_table, 'nic_key' AS child_column, 'dim_nic_code' AS parent_table, count(*) AS orphan_rows, count(DISTINCT nic_key) AS orphan_values
FROM bridge WHERE nic_key IS NOT NULL AND nic_key NOT IN (SELECT nic_key FROM nic WHERE nic_key IS NOT NULL)
UNION ALL
SELECT 'fct_registrations' AS child_table, 'geo_key' AS child_column, 'dim_geography' AS parent_table, count(*) AS orphan_rows, count(DISTINCT geo_key) AS orphan_values
FROM fact WHERE geo_key IS NOT NULL AND geo_key NOT IN (SELECT geo_key FROM geography WHERE geo_key IS NOT NULL)
