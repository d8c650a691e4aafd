WITH RECURSIVE carried AS (
    SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol,
           nullif(lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')), '') AS name
    FROM quote_history
    WHERE trim(symbol, ' ') != ''
), reached(origin, symbol) AS (
    SELECT symbol, symbol FROM carried
    UNION
    SELECT origin, other.symbol
    FROM reached JOIN carried AS own ON own.symbol = reached.symbol JOIN carried AS other ON other.name = own.name
), keyed AS (
    SELECT symbol, min(origin) AS company_key FROM reached GROUP BY symbol
), companies AS (
    SELECT company_key, count(DISTINCT symbol) AS n_symbols, count(DISTINCT name) AS n_names
    FROM keyed JOIN carried USING (symbol)
    GROUP BY company_key
)
SELECT symbol, company_key, n_symbols, n_names FROM keyed JOIN companies USING (company_key)
