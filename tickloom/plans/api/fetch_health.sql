WITH days AS (
    SELECT feed_id, make_timestamp(epoch_us(requested_at))::DATE AS call_date, count(*) AS n_calls,
           count(*) FILTER (status = 200) AS n_ok,
           count(*) FILTER (status = 429) AS n_throttled,
           count(*) FILTER (status IS NULL) AS n_timeouts,
           count(*) FILTER (status NOT IN (200, 429)) AS n_errors,
           count(*) FILTER (attempt > 1) AS n_retries,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms >= 0) AS times
    FROM api_responses
    GROUP BY feed_id, call_date
)
SELECT * EXCLUDE (times), times[(50 * len(times) + 99) // 100] AS p50_ms, times[(95 * len(times) + 99) // 100] AS p95_ms
FROM days
