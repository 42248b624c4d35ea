-- layered
SELECT search, enterprise_key, enterprise_name, state_name, district_name FROM standard_searches
