-- Partition 1 of orders-basic from offset 0 on, each record once.
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
FROM topic_log WHERE topic = 'orders-basic' AND "partition" = 1 AND "offset" >= 0
