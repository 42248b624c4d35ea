-- layered
, acts AS (
  SELECT enterprise_key, list({'nic_code': nic_code, 'nic_description': nic_description} ORDER BY nic_code) AS activities
  FROM bridge GROUP BY enterprise_key
)
SELECT d.enterprise_key, d.enterprise_name, d.communication_address, d.state_name, d.district_name, d.pincode,
       d.country, d.msme, d.registration_date, coalesce(a.activities, []) AS activities
FROM dim_enterprise d LEFT JOIN acts a ON d.enterprise_key = a.enterprise_key
