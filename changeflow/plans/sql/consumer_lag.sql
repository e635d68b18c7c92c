-- Saved position, log end and unread records per group, topic and partition.
WITH positions AS (
    SELECT group_id, topic, partition_id, topic_offset AS position FROM (
        SELECT *, row_number() OVER (
            PARTITION BY group_id, topic, partition_id
            ORDER BY saved_at DESC, topic_offset DESC) AS rn
        FROM offset_ledger)
    WHERE rn = 1
), logs AS (
    SELECT DISTINCT topic, "partition", "offset" FROM (
        SELECT topic, "partition", "offset" FROM change_log
        UNION ALL
        SELECT topic, "partition", "offset" FROM ods_log)
)
SELECT p.group_id, p.topic, p.partition_id, p.position,
       (SELECT MAX("offset") + 1 FROM logs l
         WHERE l.topic = p.topic AND l."partition" = p.partition_id) AS end_offset,
       (SELECT COUNT(*) FROM logs l
         WHERE l.topic = p.topic AND l."partition" = p.partition_id
           AND l."offset" >= p.position) AS pending
FROM positions p
