-- Appliance and electronic orders of one user at most 30 minutes apart.
SELECT a.key AS user_key, a."partition" AS a_partition, a."offset" AS a_offset, a.value.order_id AS appliance_order_id,
       e."partition" AS e_partition, e."offset" AS e_offset, e.value.order_id AS electronic_order_id,
       greatest(a."timestamp", e."timestamp") AS "time"
FROM appliance_orders a JOIN electronic_orders e
  ON a.key = e.key AND abs(epoch_us(a."timestamp") - epoch_us(e."timestamp")) <= 1800000000
WHERE a.value IS NOT NULL AND e.value IS NOT NULL
