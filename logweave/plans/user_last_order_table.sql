-- Users full-outer-joined with each user's latest appliance order.
WITH u AS (
    SELECT key, arg_max_null(value, ("offset", "timestamp", "partition")) AS value
    FROM user_updates WHERE key IS NOT NULL GROUP BY key
), o AS (
    SELECT key, arg_max_null(value, ("offset", "timestamp", "partition")) AS value
    FROM appliance_orders WHERE key IS NOT NULL GROUP BY key
), u2 AS (SELECT * FROM u WHERE value IS NOT NULL), o2 AS (SELECT * FROM o WHERE value IS NOT NULL)
SELECT coalesce(u2.key, o2.key) AS key, u2.value.name AS user_name, o2.value.order_id AS last_order_id,
       o2.value.appliance_id AS last_appliance_id
FROM u2 FULL JOIN o2 ON u2.key = o2.key
