-- Per consumer group: partitions read, records pending, largest lag, oldest committed position.
WITH pos AS (
    SELECT group_id, topic, "partition", next_offset AS committed, committed_at AS last_commit
    FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY committed_at DESC, next_offset DESC) AS rn
          FROM offset_commits) WHERE rn = 1
), recs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL),
lag AS (
    SELECT p.group_id, e.end_offset - p.committed AS lag, p.last_commit,
           (SELECT count(*) FROM recs r WHERE r.topic = p.topic AND r."partition" = p."partition"
                                          AND r."offset" >= p.committed) AS pending
    FROM pos p LEFT JOIN ends e USING (topic, "partition")
)
SELECT group_id, count(*) AS partitions, sum(pending)::BIGINT AS pending, max(lag) AS max_lag,
       min(last_commit) AS oldest_commit
FROM lag GROUP BY group_id
