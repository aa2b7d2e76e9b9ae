-- First delivery of each order id per source, with the number of deliveries.
WITH b AS (
    SELECT 'appliance' AS source, value.order_id AS order_id, "partition", "offset", "timestamp", key,
           value.user_id AS user_id FROM appliance_orders WHERE value IS NOT NULL
    UNION ALL
    SELECT 'electronic', value.order_id, "partition", "offset", "timestamp", key, value.user_id
    FROM electronic_orders WHERE value IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY source, order_id ORDER BY "timestamp", "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY source, order_id) AS deliveries
    FROM b
)
SELECT source, order_id, "partition", "offset", "timestamp", key, user_id, deliveries FROM r WHERE rn = 1
