-- Every record of the pageviews topic, once.
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
FROM topic_log WHERE topic = 'pageviews'
