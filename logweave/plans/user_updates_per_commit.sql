-- The last update of each user per 30-second interval aligned to the epoch.
WITH t AS (SELECT *, to_timestamp(floor(epoch_us("timestamp") / 30000000) * 30) AS interval_start
           FROM user_updates WHERE key IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY key, interval_start
                                   ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) AS rn FROM t)
SELECT key, interval_start, "partition", "offset", "timestamp", value IS NULL AS is_delete, value.name AS name
FROM r WHERE rn = 1
