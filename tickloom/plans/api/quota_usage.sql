WITH calls AS (
    SELECT sha256(api_key) AS key_hash, feed_id, make_timestamp(epoch_us(requested_at))::DATE AS call_date,
           count(*) OVER (PARTITION BY api_key ORDER BY epoch_us(requested_at)
                          RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS call_load
    FROM api_responses JOIN feeds USING (feed_id)
    WHERE api_key IS NOT NULL
)
SELECT key_hash, call_date, count(*) AS n_calls, count(DISTINCT feed_id) AS n_feeds, max(call_load) AS peak_load,
       count(*) FILTER (call_load > 250) AS calls_over, 345.6::DOUBLE * count(DISTINCT feed_id) AS min_pause_seconds
FROM calls
GROUP BY key_hash, call_date
