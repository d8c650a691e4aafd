WITH tidied AS (
    SELECT symbol, make_timestamp(epoch_us(snapshot_ts))::DATE AS quote_date,
           trim(regexp_replace(name, ' +', ' ', 'g'), ' ') AS name
    FROM (SELECT DISTINCT * FROM quote_history)
), days AS (
    SELECT symbol, quote_date, name
    FROM tidied
    WHERE symbol IS NOT NULL AND name != ''
    GROUP BY symbol, quote_date, name
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY count(*) DESC, name) = 1
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quote_date)
              - row_number() OVER (PARTITION BY symbol, name ORDER BY quote_date) AS stretch
    FROM days
)
SELECT symbol, (row_number() OVER in_order)::INT AS version_no, name, min(quote_date) AS valid_from,
       lead(min(quote_date)) OVER in_order AS valid_to, count(*)::INT AS n_days
FROM stretches
GROUP BY symbol, name, stretch
WINDOW in_order AS (PARTITION BY symbol ORDER BY min(quote_date))
