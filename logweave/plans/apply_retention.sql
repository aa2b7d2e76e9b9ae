-- Records no older than seven days before the log's latest timestamp.
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
FROM topic_log
WHERE "timestamp" >= (SELECT max("timestamp") FROM topic_log) - INTERVAL 604800 SECOND
