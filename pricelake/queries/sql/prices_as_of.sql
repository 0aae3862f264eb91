WITH moments AS (
    FROM silver_prices
    QUALIFY source_name
        = min(source_name) OVER (PARTITION BY coin_id, vs_currency, source_timestamp)
)
SELECT update_id, quote.price AS prior_price, quote.source_name AS prior_source,
    quote.source_timestamp AS prior_at
FROM (SELECT DISTINCT * FROM price_updates) AS asked
ASOF LEFT JOIN moments AS quote
    ON quote.coin_id = asked.coin_id AND quote.vs_currency = asked.vs_currency
    AND quote.source_timestamp < asked.source_timestamp
