-- layered
, top_code AS (SELECT nic_code FROM bridge GROUP BY nic_code ORDER BY count(*) DESC, nic_code LIMIT 1)
SELECT enterprise_key, enterprise_name FROM dim_enterprise
WHERE enterprise_key IN (SELECT enterprise_key FROM bridge WHERE nic_code = (SELECT nic_code FROM top_code))
