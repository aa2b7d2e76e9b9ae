-- Every record of the five topics, once: the final result of the subscription.
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
FROM topic_log WHERE topic IN ('orders-basic', 'counters', 'counters-avro', 'pageviews', 'purchases')
