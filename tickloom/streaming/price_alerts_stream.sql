SELECT rule_id, symbol, direction, threshold, snapshot_ts AS fired_at, feed_id, price
FROM alert_rules JOIN quote_history USING (symbol)
WHERE isfinite(price) AND price > 0 AND isfinite(threshold)
  AND snapshot_ts >= active_from AND (active_to IS NULL OR snapshot_ts < active_to)
  AND (direction = 'above' AND price >= threshold OR direction = 'below' AND price <= threshold)
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY snapshot_ts, feed_id, list_pos) = 1
