SELECT symbol, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date,
       abs(last(changes_percentage ORDER BY snapshot_ts, feed_id, list_pos)) AS actual_size,
       row_number() OVER (PARTITION BY symbol ORDER BY quote_date) - 1 AS n_earlier
FROM quote_history
WHERE symbol IS NOT NULL AND isfinite(changes_percentage)
GROUP BY symbol, quote_date
