SELECT source_timestamp::DATE AS metric_date, coin_id, vs_currency,
    first(price ORDER BY source_timestamp, source_name) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY source_timestamp, source_name) AS close_price,
    min(source_timestamp) AS opened_at,
    max(source_timestamp) AS closed_at,
    count(*) AS quote_count
FROM silver_prices
GROUP BY ALL
