-- Offset span and distinct record count per topic partition of both logs.
SELECT topic, "partition",
       MIN("offset") AS from_offset,
       MAX("offset") + 1 AS until_offset,
       COUNT(DISTINCT "offset") AS records
FROM (SELECT topic, "partition", "offset" FROM change_log
      UNION ALL
      SELECT topic, "partition", "offset" FROM ods_log)
GROUP BY topic, "partition"
