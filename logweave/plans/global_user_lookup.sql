-- Appliance orders with the user's current name, ignoring time.
WITH t AS (
    SELECT key, arg_max_null(value, ("offset", "timestamp", "partition")) AS value
    FROM user_updates WHERE key IS NOT NULL GROUP BY key
)
SELECT a."partition" AS a_partition, a."offset" AS a_offset, a.value.order_id AS order_id, a.key AS user_key,
       t.value.name AS user_name
FROM appliance_orders a LEFT JOIN t ON a.key = t.key
WHERE a.value IS NOT NULL
