-- Users re-keyed by name; the latest record by (timestamp, partition, offset) wins.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY value.name ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM user_updates WHERE value IS NOT NULL AND value.name IS NOT NULL
)
SELECT value.name AS name, key AS user_key, value.address AS address, value.user_id AS user_id,
       "timestamp", "partition", "offset"
FROM r WHERE rn = 1
