-- layered
SELECT search, enterprise_name, state_name, district_name, pincode, communication_address, country, msme, registration_date
FROM standard_searches QUALIFY row_number() OVER (PARTITION BY search ORDER BY enterprise_name, enterprise_key) <= 50000
