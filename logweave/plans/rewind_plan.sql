-- Target of a rewind to a moment per group and partition, with the records read again or skipped.
WITH records AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_log),
targets AS (
  SELECT topic, partition, coalesce(min("offset") FILTER (WHERE timestamp >= TIMESTAMP '2025-03-08 00:00:00'), max("offset") + 1) AS target
  FROM records GROUP BY topic, partition),
positions AS (
  SELECT group_id, topic, partition, next_offset AS committed FROM offset_commits
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at DESC, next_offset DESC) = 1)
SELECT p.group_id, p.topic, p.partition, p.committed, t.target,
       (SELECT count(*) FROM records r WHERE r.topic = p.topic AND r.partition = p.partition AND r."offset" >= t.target AND r."offset" < p.committed) AS reread,
       (SELECT count(*) FROM records r WHERE r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.committed AND r."offset" < t.target) AS skipped
FROM positions p LEFT JOIN targets t USING (topic, partition)
