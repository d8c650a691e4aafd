WITH RECURSIVE moves AS (
    SELECT symbol, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date, snapshot_ts, changes_percentage AS day_move
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(changes_percentage)
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY snapshot_ts DESC, feed_id DESC, list_pos DESC) = 1
), followed AS (
    SELECT DISTINCT feed_id, symbol FROM quote_history WHERE isfinite(changes_percentage)
), pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM followed AS a JOIN followed AS b ON a.feed_id = b.feed_id AND a.symbol < b.symbol
), correlations AS (
    SELECT symbol_a, symbol_b, count(*)::INT AS n_days,
           if(min(a.day_move) < max(a.day_move) AND min(b.day_move) < max(b.day_move),
              corr(a.day_move, b.day_move), NULL) AS correlation
    FROM pairs
    JOIN moves AS a ON a.symbol = symbol_a
    JOIN moves AS b ON b.symbol = symbol_b AND b.quote_date = a.quote_date
    GROUP BY symbol_a, symbol_b
    HAVING count(*) >= 10
), links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
    FROM correlations
    WHERE correlation >= 0.7
), reached(origin, symbol) AS (
    SELECT symbol, symbol FROM links
    UNION
    SELECT origin, partner FROM reached JOIN links USING (symbol)
)
SELECT symbol, group_key, count(*) OVER (PARTITION BY group_key) AS group_size, n_links
FROM (SELECT symbol, min(origin) AS group_key FROM reached GROUP BY symbol)
JOIN (SELECT symbol, count(*) AS n_links FROM links GROUP BY symbol) USING (symbol)
