-- One change event per keyed user record, deletes flagged.
SELECT key, "partition", "offset", "timestamp", value IS NULL AS is_delete,
       value.name AS name, value.address AS address, value.user_id AS user_id
FROM user_updates WHERE key IS NOT NULL
