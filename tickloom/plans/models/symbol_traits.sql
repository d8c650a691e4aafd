SELECT symbol, avg(ln(price)) AS log_price, ln(1 + avg(abs(changes_percentage))) AS log_move, ln(count(*)) AS log_count
FROM (SELECT DISTINCT * FROM quote_history)
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(changes_percentage)
GROUP BY symbol
HAVING count(*) >= 20
