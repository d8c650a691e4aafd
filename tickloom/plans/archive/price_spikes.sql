WITH ticks AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT feed_id, snapshot_ts, list_pos, symbol, price,
       median(price) OVER same_day AS median_price, count(*) OVER same_day AS n_quotes
FROM ticks
WINDOW same_day AS (PARTITION BY symbol, quote_date)
QUALIFY n_quotes >= 5 AND (price > 2 * median_price OR price < median_price / 2)
