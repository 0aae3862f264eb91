WITH @checked_sources,
sources AS (FROM checked_sources WHERE provider IN ('matrix', 'record')),
wanted AS (
    SELECT DISTINCT source_name, coin_id, upper(code) AS vs_currency, true AS is_wanted
    FROM sources, unnest(ids) AS coins(coin_id),
        unnest(CASE provider WHEN 'record' THEN ['usd'] ELSE codes END) AS currencies(code)
    WHERE coin_id IS NOT NULL
),
seen AS (
    SELECT DISTINCT source_timestamp::DATE AS metric_date, source_name, coin_id, vs_currency
    FROM silver_prices
),
grid AS (
    SELECT source_name, unnest((SELECT list(DISTINCT metric_date) FROM seen)) AS metric_date,
        (SELECT count(*) FROM wanted WHERE wanted.source_name = sources.source_name) AS expected
    FROM sources
)
SELECT metric_date, source_name, expected,
    count(is_wanted) AS delivered, count(coin_id) - count(is_wanted) AS unexpected
FROM grid
LEFT JOIN seen USING (metric_date, source_name)
LEFT JOIN wanted USING (source_name, coin_id, vs_currency)
GROUP BY ALL
