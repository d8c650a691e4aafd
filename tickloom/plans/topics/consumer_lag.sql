WITH positions AS (
    SELECT DISTINCT ON (consumer_group, topic, msg_partition) consumer_group, topic, msg_partition, next_offset
    FROM offset_commits
    ORDER BY committed_at DESC, commit_id DESC
)
SELECT consumer_group, topic, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS pending,
       min(msg_timestamp) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_pending,
       CASE WHEN next_offset IS NULL THEN 'no_commit'
            WHEN next_offset < min(msg_offset) THEN 'expired'
            WHEN next_offset > end_offset THEN 'ahead'
            WHEN next_offset = end_offset THEN 'caught_up'
            ELSE 'behind' END AS lag_state
FROM (SELECT DISTINCT consumer_group, topic FROM offset_commits)
JOIN topic_messages USING (topic)
LEFT JOIN positions USING (consumer_group, topic, msg_partition)
GROUP BY consumer_group, topic, msg_partition, next_offset
