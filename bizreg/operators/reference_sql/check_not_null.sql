-- layered
SELECT 'bronze_registrations' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE state_code IS NULL) AS null_rows FROM bronze
UNION ALL
SELECT 'bronze_registrations' AS table_name, 'state_name' AS column_name, count(*) FILTER (WHERE state_name IS NULL) AS null_rows FROM bronze
UNION ALL
SELECT 'bronze_registrations' AS table_name, 'enterprise_name' AS column_name, count(*) FILTER (WHERE enterprise_name IS NULL) AS null_rows FROM bronze
UNION ALL
SELECT 'bronze_registrations' AS table_name, 'run_id' AS column_name, count(*) FILTER (WHERE run_id IS NULL) AS null_rows FROM bronze
UNION ALL
SELECT 'bronze_registrations' AS table_name, 'batch_id' AS column_name, count(*) FILTER (WHERE batch_id IS NULL) AS null_rows FROM bronze
UNION ALL
SELECT 'bronze_registrations' AS table_name, 'source_row_number' AS column_name, count(*) FILTER (WHERE source_row_number IS NULL) AS null_rows FROM bronze
UNION ALL
SELECT 'bronze_registrations' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM bronze
UNION ALL
SELECT 'bronze_registrations' AS table_name, 'bronze_loaded_at' AS column_name, count(*) FILTER (WHERE bronze_loaded_at IS NULL) AS null_rows FROM bronze
UNION ALL
SELECT 'silver_enterprises' AS table_name, 'enterprise_key' AS column_name, count(*) FILTER (WHERE enterprise_key IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'silver_enterprises' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'silver_enterprises' AS table_name, 'msme' AS column_name, count(*) FILTER (WHERE msme IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'silver_enterprises' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE state_code IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'silver_enterprises' AS table_name, 'state_name' AS column_name, count(*) FILTER (WHERE state_name IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'silver_enterprises' AS table_name, 'enterprise_name' AS column_name, count(*) FILTER (WHERE enterprise_name IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'silver_enterprises' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'silver_enterprises' AS table_name, 'silver_loaded_at' AS column_name, count(*) FILTER (WHERE silver_loaded_at IS NULL) AS null_rows FROM silver
UNION ALL
SELECT 'silver_activities' AS table_name, 'activity_key' AS column_name, count(*) FILTER (WHERE activity_key IS NULL) AS null_rows FROM activities
UNION ALL
SELECT 'silver_activities' AS table_name, 'enterprise_key' AS column_name, count(*) FILTER (WHERE enterprise_key IS NULL) AS null_rows FROM activities
UNION ALL
SELECT 'silver_activities' AS table_name, 'nic_code' AS column_name, count(*) FILTER (WHERE nic_code IS NULL) AS null_rows FROM activities
UNION ALL
SELECT 'silver_activities' AS table_name, 'silver_loaded_at' AS column_name, count(*) FILTER (WHERE silver_loaded_at IS NULL) AS null_rows FROM activities
UNION ALL
SELECT 'bridge_enterprise_activity' AS table_name, 'enterprise_key' AS column_name, count(*) FILTER (WHERE enterprise_key IS NULL) AS null_rows FROM bridge
UNION ALL
SELECT 'bridge_enterprise_activity' AS table_name, 'nic_key' AS column_name, count(*) FILTER (WHERE nic_key IS NULL) AS null_rows FROM bridge
UNION ALL
SELECT 'bridge_enterprise_activity' AS table_name, 'nic_code' AS column_name, count(*) FILTER (WHERE nic_code IS NULL) AS null_rows FROM bridge
UNION ALL
SELECT 'dim_geography' AS table_name, 'geo_key' AS column_name, count(*) FILTER (WHERE geo_key IS NULL) AS null_rows FROM geography
UNION ALL
SELECT 'dim_geography' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM geography
UNION ALL
SELECT 'dim_geography' AS table_name, 'state_code' AS column_name, count(*) FILTER (WHERE state_code IS NULL) AS null_rows FROM geography
UNION ALL
SELECT 'dim_geography' AS table_name, 'state_name' AS column_name, count(*) FILTER (WHERE state_name IS NULL) AS null_rows FROM geography
UNION ALL
SELECT 'dim_nic_code' AS table_name, 'nic_key' AS column_name, count(*) FILTER (WHERE nic_key IS NULL) AS null_rows FROM nic
UNION ALL
SELECT 'dim_nic_code' AS table_name, 'nic_code' AS column_name, count(*) FILTER (WHERE nic_code IS NULL) AS null_rows FROM nic
UNION ALL
SELECT 'dim_enterprise' AS table_name, 'enterprise_key' AS column_name, count(*) FILTER (WHERE enterprise_key IS NULL) AS null_rows FROM dim_enterprise
UNION ALL
SELECT 'dim_enterprise' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM dim_enterprise
UNION ALL
SELECT 'dim_enterprise' AS table_name, 'msme' AS column_name, count(*) FILTER (WHERE msme IS NULL) AS null_rows FROM dim_enterprise
UNION ALL
SELECT 'dim_enterprise' AS table_name, 'enterprise_name' AS column_name, count(*) FILTER (WHERE enterprise_name IS NULL) AS null_rows FROM dim_enterprise
UNION ALL
SELECT 'fct_registrations' AS table_name, 'registration_key' AS column_name, count(*) FILTER (WHERE registration_key IS NULL) AS null_rows FROM fact
UNION ALL
SELECT 'fct_registrations' AS table_name, 'enterprise_key' AS column_name, count(*) FILTER (WHERE enterprise_key IS NULL) AS null_rows FROM fact
UNION ALL
SELECT 'fct_registrations' AS table_name, 'geo_key' AS column_name, count(*) FILTER (WHERE geo_key IS NULL) AS null_rows FROM fact
UNION ALL
SELECT 'fct_registrations' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS null_rows FROM fact
UNION ALL
SELECT 'fct_registrations' AS table_name, 'msme' AS column_name, count(*) FILTER (WHERE msme IS NULL) AS null_rows FROM fact
UNION ALL
SELECT 'fct_registrations' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS null_rows FROM fact
