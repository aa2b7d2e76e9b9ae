-- orders-basic records, unchanged, each once.
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM topic_log WHERE topic = 'orders-basic'
