-- layered
SELECT state_name, district_name, count(*) AS enterprises, count(DISTINCT district_code) AS district_codes,
       count(DISTINCT pincode) AS pincodes
FROM dim_enterprise GROUP BY state_name, district_name
