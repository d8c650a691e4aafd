WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, run_id, poll_no ORDER BY attempt, response_id) AS try_no,
           status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 AS retried
    FROM api_responses
), made AS (
    SELECT * FROM tries AS this
    WHERE try_no <= 3 AND NOT EXISTS (
        SELECT 1 FROM tries AS earlier
        WHERE earlier.feed_id = this.feed_id AND earlier.run_id = this.run_id AND earlier.poll_no = this.poll_no
          AND earlier.try_no < this.try_no AND NOT earlier.retried)
)
SELECT feed_id, run_id, poll_no, url, try_no::INT AS tries, status, body
FROM made JOIN feeds USING (feed_id)
QUALIFY try_no = max(try_no) OVER (PARTITION BY feed_id, run_id, poll_no)
