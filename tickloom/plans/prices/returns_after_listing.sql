WITH ticks AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
), entries AS (
    SELECT symbol, quote_date, unnest([1, 24]) AS horizon_hours, min(snapshot_ts) AS entry_ts,
           first(price ORDER BY snapshot_ts, feed_id, list_pos) AS entry_price
    FROM ticks
    GROUP BY symbol, quote_date
)
SELECT entries.*, snapshot_ts AS later_ts, price AS later_price, price / entry_price AS price_ratio
FROM entries
LEFT JOIN ticks ON ticks.symbol = entries.symbol
               AND epoch_us(snapshot_ts) >= epoch_us(entry_ts) + horizon_hours * 3600000000
               AND epoch_us(snapshot_ts) < epoch_us(entry_ts) + horizon_hours * 7200000000
QUALIFY row_number() OVER (PARTITION BY entries.symbol, entries.quote_date, horizon_hours
                           ORDER BY snapshot_ts, feed_id, list_pos) = 1
