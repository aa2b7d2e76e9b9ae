-- Purchases rendered as labelled text lines.
SELECT DISTINCT "partition", "offset",
       '[purchases]: ' || coalesce(decode(key), 'null') || ', ' || coalesce(decode(value), 'null') AS line
FROM topic_log WHERE topic = 'purchases'
