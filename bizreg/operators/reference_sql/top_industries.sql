-- layered
SELECT CASE WHEN n.nic_description IS NULL OR n.nic_description = '' THEN b.nic_code
            ELSE b.nic_code || ' — ' || n.nic_description END AS label,
       count(*) AS value
FROM bridge b JOIN nic n ON b.nic_code = n.nic_code
GROUP BY b.nic_code, n.nic_description ORDER BY value DESC, label ASC LIMIT 10
