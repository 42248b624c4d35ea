-- layered
SELECT * FROM bridge
