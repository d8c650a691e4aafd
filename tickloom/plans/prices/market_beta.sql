WITH moves AS (
    SELECT symbol, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date, snapshot_ts, changes_percentage AS day_move
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(changes_percentage)
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY snapshot_ts DESC, feed_id DESC, list_pos DESC) = 1
)
SELECT symbol, count(*)::INT AS n_days,
       if(min(market) < max(market), regr_slope(day_move, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(day_move, market), NULL) AS alpha,
       if(min(market) < max(market) AND min(day_move) < max(day_move), corr(day_move, market) ** 2, NULL) AS r_squared
FROM moves JOIN (SELECT quote_date, avg(day_move) AS market FROM moves GROUP BY quote_date) USING (quote_date)
GROUP BY symbol
HAVING count(*) >= 10
