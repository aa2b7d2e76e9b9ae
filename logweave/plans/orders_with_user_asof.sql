-- Each appliance order with the user's value at the order's time.
WITH v AS (
    SELECT a."partition" AS a_partition, a."offset" AS a_offset, a.value.order_id AS order_id, a.key AS user_key,
           (SELECT arg_max_null(u.value, (u."timestamp", u."offset")) FROM user_updates u
             WHERE u.key = a.key AND u."timestamp" <= a."timestamp") AS uv
    FROM appliance_orders a WHERE a.value IS NOT NULL
)
SELECT a_partition, a_offset, order_id, user_key, uv.name AS user_name, uv.address AS user_address FROM v
