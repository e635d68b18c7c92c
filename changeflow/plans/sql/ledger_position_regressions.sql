-- Saves whose position is lower than the save just before it.
WITH saves AS (SELECT DISTINCT * FROM offset_ledger),
ordered AS (
    SELECT *, lag(topic_offset) OVER (
        PARTITION BY group_id, topic, partition_id
        ORDER BY saved_at, topic_offset) AS previous_offset
    FROM saves
)
SELECT group_id, topic, partition_id, saved_at, previous_offset, topic_offset, batch_id
FROM ordered WHERE topic_offset < previous_offset
