-- layered
SELECT * FROM silver
