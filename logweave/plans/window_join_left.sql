-- Window join that keeps appliance orders without a partner.
WITH a AS (SELECT * FROM appliance_orders WHERE value IS NOT NULL),
     e AS (SELECT * FROM electronic_orders WHERE value IS NOT NULL)
SELECT a.key AS user_key, a."partition" AS a_partition, a."offset" AS a_offset, a.value.order_id AS appliance_order_id,
       e."partition" AS e_partition, e."offset" AS e_offset, e.value.order_id AS electronic_order_id,
       CASE WHEN e."timestamp" IS NULL THEN a."timestamp" ELSE greatest(a."timestamp", e."timestamp") END AS "time"
FROM a LEFT JOIN e
  ON a.key = e.key AND abs(epoch_us(a."timestamp") - epoch_us(e."timestamp")) <= 1800000000
