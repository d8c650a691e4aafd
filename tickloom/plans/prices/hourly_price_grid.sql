WITH ticks AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date,
           epoch(date_trunc('hour', make_timestamp(epoch_us(snapshot_ts))))::BIGINT // 3600 AS tick_hour
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
), grid AS (
    SELECT symbol, quote_date, unnest(generate_series(min(tick_hour), max(tick_hour))) AS hour_no
    FROM ticks
    GROUP BY symbol, quote_date
)
SELECT symbol, to_timestamp(hour_no * 3600) AS hour_start,
       count(*) FILTER (snapshot_ts >= to_timestamp(hour_no * 3600)) AS n_quotes,
       last(price ORDER BY snapshot_ts, feed_id, list_pos) AS price, max(snapshot_ts) AS quoted_at
FROM grid JOIN ticks USING (symbol, quote_date)
WHERE snapshot_ts < to_timestamp((hour_no + 1) * 3600)
GROUP BY symbol, hour_no
