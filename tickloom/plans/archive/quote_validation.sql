WITH checked AS (
    SELECT feed_id, snapshot_ts, list_pos, symbol,
           NOT coalesce(regexp_full_match(symbol, '[A-Z0-9.-]+'), false) AS bad_symbol,
           coalesce(replace(name, ' ', ''), '') = '' AS no_name,
           NOT coalesce(isfinite(price) AND price > 0, false) AS bad_price,
           NOT coalesce(isfinite(change) AND isfinite(changes_percentage), false) AS bad_change,
           NOT bad_price AND NOT bad_change
               AND (price - change <= 0 OR abs(changes_percentage - 100 * change / (price - change)) > 0.01)
               AS percent_mismatch,
           symbol IS NOT NULL AND row_number() OVER (PARTITION BY feed_id, snapshot_ts, symbol ORDER BY list_pos) > 1
               AS symbol_repeated
    FROM (SELECT DISTINCT * FROM quote_history)
)
SELECT feed_id, snapshot_ts, list_pos, fault, symbol
FROM checked
UNPIVOT (failed FOR fault IN (bad_symbol, no_name, bad_price, bad_change, percent_mismatch, symbol_repeated))
WHERE failed
