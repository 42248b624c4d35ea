WITH last AS (SELECT DATE '2026-11-20' AS d)
SELECT strftime(d, '%d-%b-%Y') AS last_updated,
       strftime(CASE WHEN day(d) < 15 THEN date_trunc('month', d) + INTERVAL 14 DAY
                     ELSE date_trunc('month', d) + INTERVAL 1 MONTH END, '%d-%b-%Y') AS next_update
FROM last
