-- layered
SELECT * FROM geography
