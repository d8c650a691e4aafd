WITH calls AS (
    SELECT *, row_number() OVER in_order AS call_no, lead(requested_at) OVER in_order AS next_at
    FROM api_responses
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY requested_at, response_id)
), failures AS (
    SELECT *, call_no - row_number() OVER (PARTITION BY feed_id ORDER BY call_no) AS stretch
    FROM calls
    WHERE status IS DISTINCT FROM 200
)
SELECT feed_id, first(response_id ORDER BY call_no) AS first_response_id, min(requested_at) AS started_at,
       first(status ORDER BY call_no) AS first_status, max(requested_at) AS last_failed_at,
       count(*) AS failed_calls, last(next_at ORDER BY call_no) AS recovered_at
FROM failures
GROUP BY feed_id, stretch
HAVING count(*) >= 3
