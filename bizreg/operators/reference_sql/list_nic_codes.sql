-- layered
SELECT nic_code, nic_description FROM nic ORDER BY nic_code
