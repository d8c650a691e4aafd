WITH marked AS (
    SELECT *, row_number() OVER feed AS place,
           msg_key IS NULL OR row_number() OVER feed = 1 OR msg_value IS DISTINCT FROM lag(msg_value) OVER feed AS kept
    FROM topic_messages
    WINDOW feed AS (PARTITION BY topic, msg_key ORDER BY msg_timestamp, msg_partition, msg_offset)
), runs AS (
    SELECT *, count(*) FILTER (kept) OVER (PARTITION BY topic, msg_key ORDER BY place) AS run_no FROM marked
)
SELECT topic, arg_min(msg_partition, place) AS msg_partition, arg_min(msg_offset, place) AS msg_offset,
       min(msg_timestamp) AS msg_timestamp, count(*) - 1 AS repeats, max(msg_timestamp) AS last_seen
FROM runs
GROUP BY topic, msg_key, run_no
