SELECT source_timestamp::DATE AS metric_date, vs_currency,
    count(*) AS quote_count,
    count(DISTINCT coin_id) AS coin_count,
    count(DISTINCT source_name) AS source_count,
    count(*) FILTER (price = 0) AS zero_count,
    count(*) FILTER (price < 0) AS negative_count,
    count(*) FILTER (processed_timestamp::DATE > source_timestamp::DATE) AS late_count,
    count(*) FILTER (processed_timestamp IS NULL) AS undated_count
FROM silver_prices
GROUP BY ALL
