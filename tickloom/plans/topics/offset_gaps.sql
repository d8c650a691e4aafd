SELECT topic, msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER arrival - 1 AS last_missing,
       lead(msg_offset) OVER arrival - msg_offset - 1 AS n_missing,
       msg_timestamp AS ts_before, lead(msg_timestamp) OVER arrival AS ts_after
FROM topic_messages
WINDOW arrival AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
