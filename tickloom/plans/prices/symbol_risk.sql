WITH ticks AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
), closes AS (
    SELECT symbol, quote_date, last(price ORDER BY snapshot_ts, feed_id, list_pos) AS price
    FROM ticks
    GROUP BY symbol, quote_date
), days AS (
    SELECT *, ln(price / lag(price) OVER by_day) AS log_return, 1 - price / max(price) OVER by_day AS drawdown
    FROM closes
    WINDOW by_day AS (PARTITION BY symbol ORDER BY quote_date)
)
SELECT symbol, count(*)::INT AS n_days, arg_max(price, quote_date) / arg_min(price, quote_date) AS growth,
       stddev_samp(log_return) AS volatility, max(drawdown) AS max_drawdown
FROM days
GROUP BY symbol
