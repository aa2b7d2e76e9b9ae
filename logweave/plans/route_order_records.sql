-- orders-basic records fanned out to every route whose filter they pass.
WITH recs AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_log WHERE topic = 'orders-basic')
SELECT 'orders-numbered' AS route, "partition", "offset", key, value FROM recs WHERE contains(decode(value), 'orderNumber-')
UNION ALL
SELECT 'orders-bogus', "partition", "offset", key, value FROM recs WHERE starts_with(decode(value), 'bogus-')
UNION ALL
SELECT 'orders-keyed', "partition", "offset", key, value FROM recs WHERE key IS NOT NULL
