WITH ticks AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT symbol, quote_date, first(price ORDER BY snapshot_ts, feed_id, list_pos) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY snapshot_ts, feed_id, list_pos) AS close_price, count(*) AS n_quotes,
       count(DISTINCT date_trunc('week', make_timestamp(epoch_us(stored_at))))::INT AS n_loads
FROM ticks
GROUP BY symbol, quote_date
