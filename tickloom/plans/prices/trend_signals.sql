WITH RECURSIVE closes AS (
    SELECT symbol, to_timestamp(epoch(date_trunc('hour', make_timestamp(epoch_us(snapshot_ts))))) AS hour_start,
           last(price ORDER BY snapshot_ts, feed_id, list_pos) AS close_price,
           row_number() OVER (PARTITION BY symbol ORDER BY hour_start) AS step
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY symbol, hour_start
), means(symbol, step, ema_fast, ema_slow) AS (
    SELECT symbol, step, close_price, close_price FROM closes WHERE step = 1
    UNION ALL
    SELECT closes.symbol, closes.step,
           2 / 13 * close_price + (1 - 2 / 13) * ema_fast, 2 / 27 * close_price + (1 - 2 / 27) * ema_slow
    FROM means JOIN closes ON closes.symbol = means.symbol AND closes.step = means.step + 1
), trends AS (
    SELECT symbol, hour_start, close_price, ema_fast, ema_slow,
           CASE WHEN ema_fast > 1.001 * ema_slow THEN 'up'
                WHEN ema_fast < 0.999 * ema_slow THEN 'down'
                ELSE 'flat' END AS trend
    FROM closes JOIN means USING (symbol, step)
)
SELECT *, coalesce(trend != lag(trend) OVER (PARTITION BY symbol ORDER BY hour_start), false) AS turned FROM trends
