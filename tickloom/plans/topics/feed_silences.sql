WITH beats AS (
    SELECT DISTINCT feed_id, 3::BIGINT * if(pause_seconds > 0, pause_seconds, 5) AS patience, msg_timestamp AS last_seen
    FROM feeds LEFT JOIN topic_messages ON topic_messages.topic = feeds.topic AND msg_key = encode(feed_name)
), waits AS (
    SELECT *, lead(last_seen) OVER (PARTITION BY feed_id ORDER BY last_seen) AS resumed_at,
           (epoch_us(coalesce(resumed_at, (SELECT max(msg_timestamp) FROM topic_messages))) - epoch_us(last_seen)) / 1e6
               AS silent_seconds
    FROM beats
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY last_seen) AS silence_no,
       last_seen, resumed_at, silent_seconds
FROM waits
WHERE last_seen IS NULL OR silent_seconds > patience
