-- Committed position, end offset, lag and pending records per group and partition.
WITH pos AS (
    SELECT group_id, topic, "partition", next_offset AS committed, committed_at AS last_commit
    FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY committed_at DESC, next_offset DESC) AS rn
          FROM offset_commits) WHERE rn = 1
), recs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.committed, e.end_offset,
       e.end_offset - p.committed AS lag,
       (SELECT count(*) FROM recs r WHERE r.topic = p.topic AND r."partition" = p."partition"
                                      AND r."offset" >= p.committed) AS pending,
       p.last_commit
FROM pos p LEFT JOIN ends e USING (topic, "partition")
