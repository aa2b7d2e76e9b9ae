-- Orders with the name and address that the latest user update holds.
WITH users AS (
  SELECT key, value FROM user_updates WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, timestamp DESC, partition DESC) = 1)
SELECT o.partition AS e_partition, o."offset" AS e_offset, o.value.order_id AS order_id, o.value.electronic_id AS electronic_id,
       o.value.user_id AS user_id, u.value.name AS user_name, u.value.address AS user_address
FROM electronic_orders o LEFT JOIN users u ON u.key = o.value.user_id AND u.value IS NOT NULL
WHERE o.value IS NOT NULL
