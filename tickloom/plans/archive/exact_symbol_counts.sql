WITH periods AS (
    SELECT symbol, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date,
           unnest(['day', 'week', 'all']) AS grain,
           unnest([quote_date, date_trunc('week', quote_date)::DATE, NULL]) AS period
    FROM quote_history
    WHERE symbol IS NOT NULL
)
SELECT grain, if(grain = 'all', min(quote_date), period) AS period_start,
       count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols
FROM periods
GROUP BY grain, period
