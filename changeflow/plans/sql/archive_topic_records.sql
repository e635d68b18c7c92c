-- Every change log record once; rows repeating a position are identical copies.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM change_log
