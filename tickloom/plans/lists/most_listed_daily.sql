WITH members AS (
    SELECT DISTINCT feed_id, snapshot_ts, symbol, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date
    FROM quote_history
    WHERE symbol IS NOT NULL
), counts AS (
    SELECT quote_date, symbol, count(*) AS n_snapshots, count(DISTINCT feed_id) AS n_feeds
    FROM members
    GROUP BY quote_date, symbol
), totals AS (
    SELECT quote_date, count(DISTINCT (feed_id, snapshot_ts)) AS day_snapshots FROM members GROUP BY quote_date
)
SELECT quote_date, (row_number() OVER ranking)::INT AS place, symbol, n_snapshots, n_feeds,
       n_snapshots / day_snapshots AS snapshot_share
FROM counts JOIN totals USING (quote_date)
WINDOW ranking AS (PARTITION BY quote_date ORDER BY n_snapshots DESC, n_feeds DESC, symbol)
QUALIFY place <= 20
