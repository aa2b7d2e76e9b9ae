-- Each user's latest record by offset, tombstoned users removed.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "timestamp" DESC, "partition" DESC) AS rn
    FROM user_updates WHERE key IS NOT NULL
)
SELECT key, value.name AS name, value.address AS address, value.user_id AS user_id,
       "partition", "offset", "timestamp"
FROM r WHERE rn = 1 AND value IS NOT NULL
