-- Order pairs within 30 minutes with the user's name as of the pair's time ('' when none).
WITH p AS (
    SELECT a.key AS user_key, a."partition" AS a_partition, a."offset" AS a_offset, a.value.order_id AS appliance_order_id,
           a.value.appliance_id AS appliance_id, e."partition" AS e_partition, e."offset" AS e_offset,
           e.value.order_id AS electronic_order_id, greatest(a."timestamp", e."timestamp") AS t
    FROM appliance_orders a JOIN electronic_orders e
      ON a.key = e.key AND abs(epoch_us(a."timestamp") - epoch_us(e."timestamp")) <= 1800000000
    WHERE a.value IS NOT NULL AND e.value IS NOT NULL
), v AS (
    SELECT p.*, (SELECT arg_max_null(u.value, (u."timestamp", u."offset")) FROM user_updates u
                  WHERE u.key = p.user_key AND u."timestamp" <= p.t) AS uv
    FROM p
)
SELECT electronic_order_id, appliance_order_id, appliance_id, coalesce(uv.name, '') AS user_name,
       floor(epoch_us(t) / 1000)::BIGINT AS "time", user_key, a_partition, a_offset, e_partition, e_offset
FROM v
