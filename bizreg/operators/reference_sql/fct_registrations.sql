-- layered
SELECT * FROM fact
