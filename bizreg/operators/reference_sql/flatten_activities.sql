-- layered
SELECT * FROM flat
