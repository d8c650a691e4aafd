WITH chosen AS (
    SELECT feed_id, snapshot_ts, greatest(count(*) OVER (PARTITION BY feed_id) / 3, 1) AS weight
    FROM (SELECT DISTINCT feed_id, snapshot_ts FROM quote_history)
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY sha256(feed_id || ':' || epoch_us(snapshot_ts))) <= 3
)
SELECT DISTINCT feed_id, snapshot_ts, list_pos, symbol, name, change, price, changes_percentage, weight
FROM quote_history JOIN chosen USING (feed_id, snapshot_ts)
