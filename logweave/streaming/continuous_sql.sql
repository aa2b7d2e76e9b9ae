-- Views and latest view time per page over the declared page-view stream.
WITH recs AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM topic_log WHERE topic = 'pageviews' AND value IS NOT NULL),
views AS (
  SELECT CASE WHEN json_type(v, '$.viewtime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.viewtime') AS BIGINT) END AS viewtime,
         CASE WHEN json_type(v, '$.pageid') = 'VARCHAR' THEN json_extract_string(v, '$.pageid') END AS pageid
  FROM recs WHERE json_valid(v) AND json_type(v) = 'OBJECT')
SELECT pageid, count(*) AS views, max(viewtime) AS last_viewtime FROM views WHERE pageid IS NOT NULL GROUP BY pageid
