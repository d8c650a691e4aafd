WITH snapshots AS (
    SELECT feed_id, snapshot_ts, list((list_pos, symbol, price) ORDER BY list_pos) AS quotes
    FROM (SELECT DISTINCT *, make_timestamp(epoch_us(snapshot_ts)) AS utc FROM quote_history)
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
      AND isodow(utc) <= 5 AND utc::TIME >= '13:30' AND utc::TIME < '20:00'
    GROUP BY feed_id, snapshot_ts
), spells AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY snapshot_ts)
              - row_number() OVER (PARTITION BY feed_id, quotes ORDER BY snapshot_ts) AS spell
    FROM snapshots
)
SELECT feed_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, count(*) AS n_snapshots,
       len(quotes) AS n_quotes
FROM spells
GROUP BY feed_id, quotes, spell
HAVING n_snapshots >= 3 AND epoch_us(last_ts) - epoch_us(first_ts) >= 600000000
