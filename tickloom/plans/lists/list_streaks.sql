WITH members AS (
    SELECT feed_id, snapshot_ts, symbol, min(list_pos) AS list_pos,
           dense_rank() OVER (PARTITION BY feed_id ORDER BY snapshot_ts) AS snapshot_no
    FROM quote_history
    WHERE symbol IS NOT NULL
    GROUP BY feed_id, snapshot_ts, symbol
), marked AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY feed_id, symbol ORDER BY snapshot_no) AS streak,
           snapshot_no = max(snapshot_no) OVER (PARTITION BY feed_id) AS is_last
    FROM members
)
SELECT feed_id, symbol, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, count(*) AS n_snapshots,
       min(list_pos) AS best_pos, bool_or(is_last) AS ongoing
FROM marked
GROUP BY feed_id, symbol, streak
