-- Change records whose partition, key and value appeared at a lower offset.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", key, value
    FROM change_log WHERE topic = 'shop_binlog' AND value IS NOT NULL
), firsts AS (
    SELECT "partition", key, value, MIN("offset") AS first_offset
    FROM messages GROUP BY "partition", key, value
)
SELECT m."partition", m."offset", f.first_offset
FROM messages m JOIN firsts f
  ON m."partition" = f."partition" AND m.key IS NOT DISTINCT FROM f.key AND m.value = f.value
WHERE m."offset" > f.first_offset
