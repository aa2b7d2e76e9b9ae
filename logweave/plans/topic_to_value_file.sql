-- Values of orders-basic as text lines; tombstones write nothing.
SELECT DISTINCT "partition", "offset", decode(value) AS line
FROM topic_log WHERE topic = 'orders-basic' AND value IS NOT NULL
