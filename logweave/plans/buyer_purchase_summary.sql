-- Purchases per buyer and the item of the latest purchase.
WITH recs AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM topic_log
              WHERE topic = 'purchases' AND key IS NOT NULL AND value IS NOT NULL)
SELECT decode(key) AS buyer, count(*) AS purchases,
       decode(arg_max(value, ("offset", "timestamp", "partition"))) AS latest_item
FROM recs GROUP BY key
