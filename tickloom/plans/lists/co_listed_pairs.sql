WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n
    FROM (SELECT DISTINCT feed_id, snapshot_ts, symbol FROM quote_history WHERE symbol IS NOT NULL)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / a.n / b.n * (SELECT count(DISTINCT (feed_id, snapshot_ts)) FROM members) AS lift
FROM members AS a JOIN members AS b USING (feed_id, snapshot_ts)
WHERE a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.n, b.n
HAVING count(*) >= 20
