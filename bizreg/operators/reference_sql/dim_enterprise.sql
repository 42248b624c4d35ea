-- layered
SELECT * FROM dim_enterprise
