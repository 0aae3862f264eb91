SELECT source_timestamp::DATE AS metric_date, other.vs_currency,
    median(other.price::DOUBLE / usd.price::DOUBLE) AS units_per_usd,
    count(*) AS pair_count,
    count(DISTINCT coin_id) AS coin_count
FROM silver_prices AS other
JOIN silver_prices AS usd USING (coin_id, source_name, source_timestamp)
WHERE usd.vs_currency = 'USD' AND other.vs_currency <> 'USD' AND usd.price > 0 AND other.price > 0
GROUP BY ALL
