-- layered
SELECT * FROM activities
