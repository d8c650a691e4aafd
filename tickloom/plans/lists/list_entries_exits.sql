WITH members AS (
    SELECT feed_id, snapshot_ts, symbol, min(list_pos) AS list_pos,
           dense_rank() OVER (PARTITION BY feed_id ORDER BY snapshot_ts) AS snapshot_no
    FROM quote_history
    WHERE symbol IS NOT NULL
    GROUP BY feed_id, snapshot_ts, symbol
), snapshots AS (
    SELECT *, lag(snapshot_ts) OVER (PARTITION BY feed_id ORDER BY snapshot_no) AS previous_ts
    FROM (SELECT DISTINCT feed_id, snapshot_no, snapshot_ts FROM members)
), movements AS (
    SELECT feed_id, snapshot_no, symbol, if(was.list_pos IS NULL, 'entered', 'left') AS movement,
           coalesce(was.list_pos, members.list_pos) AS list_pos
    FROM (SELECT feed_id, snapshot_no + 1 AS snapshot_no, symbol, list_pos FROM members) AS was
    FULL JOIN members USING (feed_id, snapshot_no, symbol)
    WHERE was.list_pos IS NULL OR members.list_pos IS NULL
)
SELECT feed_id, snapshot_ts, symbol, previous_ts, movement, list_pos
FROM movements JOIN snapshots USING (feed_id, snapshot_no)
WHERE previous_ts IS NOT NULL
