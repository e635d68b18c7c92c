-- Group splitter-00's latest saved position per partition of shop_binlog.
SELECT partition_id, topic_offset FROM (
    SELECT partition_id, topic_offset, row_number() OVER (
        PARTITION BY partition_id ORDER BY saved_at DESC, topic_offset DESC) AS rn
    FROM offset_ledger WHERE topic = 'shop_binlog' AND group_id = 'splitter-00')
WHERE rn = 1
