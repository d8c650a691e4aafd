WITH used AS (
    SELECT feed_id, snapshot_ts, arg_min(changes_percentage, list_pos) AS pct
    FROM quote_history
    WHERE symbol IS NOT NULL AND isfinite(changes_percentage)
    GROUP BY feed_id, snapshot_ts, symbol
), snapshots AS (
    SELECT feed_id, snapshot_ts, count(pct)::INT AS n_symbols,
           (count(*) FILTER (pct > 0))::INT AS advancers,
           (count(*) FILTER (pct < 0))::INT AS decliners,
           (count(*) FILTER (pct = 0))::INT AS flat,
           median(pct) AS median_move
    FROM (SELECT DISTINCT feed_id, snapshot_ts FROM quote_history) LEFT JOIN used USING (feed_id, snapshot_ts)
    GROUP BY feed_id, snapshot_ts
)
SELECT *, (sum(advancers - decliners) OVER same_day)::BIGINT AS running_balance
FROM snapshots
WINDOW same_day AS (PARTITION BY feed_id, make_timestamp(epoch_us(snapshot_ts))::DATE ORDER BY snapshot_ts)
