-- layered
SELECT (SELECT count(*) FROM dim_enterprise) AS total_enterprises,
       (SELECT count(DISTINCT state_name) FROM geography) AS total_states,
       (SELECT count(DISTINCT district_name) FROM geography) AS total_districts,
       (SELECT count(*) FROM nic) AS total_industries
