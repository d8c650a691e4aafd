SELECT DISTINCT ON (symbol, snapshot_ts) symbol, snapshot_ts, count(*) OVER last_hour AS n_quotes,
       avg(price) OVER last_hour AS mean_price, min(price) OVER last_hour AS min_price,
       max(price) OVER last_hour AS max_price
FROM (SELECT DISTINCT * FROM quote_history WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0)
WINDOW last_hour AS (PARTITION BY symbol ORDER BY epoch_us(snapshot_ts)
                     RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
