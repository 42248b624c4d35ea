-- layered
SELECT 'bronze_registrations' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver_enterprises', count(*) FROM silver
UNION ALL SELECT 'silver_activities', count(*) FROM activities
UNION ALL SELECT 'dim_enterprise', count(*) FROM dim_enterprise
UNION ALL SELECT 'dim_geography', count(*) FROM geography
UNION ALL SELECT 'dim_nic_code', count(*) FROM nic
UNION ALL SELECT 'fct_registrations', count(*) FROM fact
UNION ALL SELECT 'bridge_enterprise_activity', count(*) FROM bridge
