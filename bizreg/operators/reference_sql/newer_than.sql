SELECT * FROM raw_registrations
WHERE _ingested_at > coalesce((SELECT max(_ingested_at) FROM raw_registrations
                               WHERE _ingested_at < TIMESTAMPTZ '2026-10-17 00:00:00+00'),
                              TIMESTAMPTZ '0001-01-01 00:00:00+00')
