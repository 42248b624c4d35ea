-- layered
SELECT * FROM nic
