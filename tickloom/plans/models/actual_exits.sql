WITH lists AS (
    SELECT feed_id, snapshot_ts, list(DISTINCT symbol) AS symbols
    FROM quote_history
    WHERE symbol IS NOT NULL
    GROUP BY feed_id, snapshot_ts
), steps AS (
    SELECT *, lead(snapshot_ts) OVER polls AS next_ts, lead(symbols) OVER polls AS next_symbols
    FROM lists
    WINDOW polls AS (PARTITION BY feed_id ORDER BY snapshot_ts)
)
SELECT feed_id, snapshot_ts, symbol, NOT list_contains(next_symbols, symbol) AS exited, next_ts
FROM (SELECT *, unnest(symbols) AS symbol FROM steps WHERE next_ts IS NOT NULL)
