-- layered
SELECT * FROM bronze
