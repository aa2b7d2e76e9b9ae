-- Records of the file-writer group's topics from its committed positions on.
WITH pos AS (
    SELECT topic, "partition", next_offset AS committed
    FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                       ORDER BY committed_at DESC, next_offset DESC) AS rn
          FROM offset_commits WHERE group_id = 'file-writer') WHERE rn = 1
)
SELECT DISTINCT l.topic, l."partition", l."offset", l."timestamp", l.key, l.value
FROM topic_log l LEFT JOIN pos p USING (topic, "partition")
WHERE l.topic IN (SELECT topic FROM pos) AND (p.committed IS NULL OR l."offset" >= p.committed)
