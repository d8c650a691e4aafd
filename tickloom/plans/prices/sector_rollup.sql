WITH moves AS (
    SELECT symbol, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date, snapshot_ts, changes_percentage AS day_move
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(changes_percentage)
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY snapshot_ts DESC, feed_id DESC, list_pos DESC) = 1
), listed AS (
    SELECT quote_date, day_move, coalesce(venue, 'unknown') AS own_venue, coalesce(sector, 'unknown') AS own_sector
    FROM moves LEFT JOIN symbol_listings ON symbol_listings.symbol = moves.symbol AND valid_from <= snapshot_ts
    QUALIFY row_number() OVER (PARTITION BY moves.symbol, quote_date ORDER BY valid_from DESC, listing_id DESC) = 1
)
SELECT CASE WHEN own_venue IS NULL THEN 'day' WHEN own_sector IS NULL THEN 'venue' ELSE 'sector' END AS grain,
       quote_date, coalesce(own_venue, 'ALL') AS venue, coalesce(own_sector, 'ALL') AS sector,
       count(*) AS n_symbols, count(*) FILTER (day_move > 0) AS advancers, count(*) FILTER (day_move < 0) AS decliners,
       avg(day_move) AS mean_move
FROM listed
GROUP BY quote_date, ROLLUP (own_venue, own_sector)
