WITH lateness AS (
    SELECT topic, greatest(0, max(epoch_us(msg_timestamp)) OVER earlier - epoch_us(msg_timestamp)) / 1e6 AS late_seconds
    FROM topic_messages
    WINDOW earlier AS (PARTITION BY topic, msg_partition ORDER BY msg_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, wait_seconds, count(*) AS n_messages, count(*) FILTER (late_seconds > wait_seconds) AS too_late,
       too_late / n_messages AS late_share, max(late_seconds) AS max_late_seconds
FROM (SELECT *, unnest([0, 5, 60, 360, 3600, 86400]) AS wait_seconds FROM lateness)
GROUP BY topic, wait_seconds
