WITH covered AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id) AS n
    FROM (SELECT DISTINCT feed_id, symbol FROM quote_history WHERE symbol IS NOT NULL)
)
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, count(*) AS n_shared, a.n + b.n - count(*) AS n_union,
       n_shared / n_union AS similarity
FROM covered AS a JOIN covered AS b USING (symbol)
WHERE a.feed_id < b.feed_id
GROUP BY a.feed_id, b.feed_id, a.n, b.n
HAVING 2 * n_shared >= n_union
