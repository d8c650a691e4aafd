SELECT make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out,
       count(DISTINCT (feed_id, snapshot_ts)) AS n_snapshots, count(DISTINCT symbol) AS n_symbols,
       count(*) FILTER (make_timestamp(epoch_us(stored_at))::DATE > make_timestamp(epoch_us(snapshot_ts))::DATE)
           AS late_rows,
       min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
FROM (SELECT *, count(*) AS copies FROM quote_history GROUP BY ALL)
GROUP BY quote_date
