-- layered
SELECT DISTINCT state_name FROM geography WHERE state_name IS NOT NULL ORDER BY state_name
