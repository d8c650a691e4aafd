WITH closes AS (
    SELECT symbol, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date, price, change
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(change) AND change < price
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY snapshot_ts DESC, feed_id DESC, list_pos DESC) = 1
), ratios AS (
    SELECT *, lag(price) OVER by_day / (price - change) AS quotient,
           if(quote_date - lag(quote_date) OVER by_day <= 4 AND (quotient > 1.75 OR quotient < 0.57), quotient, 1)
               AS split_ratio
    FROM closes
    WINDOW by_day AS (PARTITION BY symbol ORDER BY quote_date)
)
SELECT symbol, quote_date, price AS close_price, split_ratio,
       price / coalesce(product(split_ratio) OVER later, 1) AS adjusted_close
FROM ratios
WINDOW later AS (PARTITION BY symbol ORDER BY quote_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
