-- Records more than 300 s behind the latest earlier record of their topic partition.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_log
), scanned AS (
    SELECT *, MAX("timestamp") OVER (
        PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
    FROM records
)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(ahead) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM scanned
WHERE epoch_us(ahead) - epoch_us("timestamp") > 300000000
