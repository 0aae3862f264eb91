SELECT coin_id, vs_currency, source_name, source_timestamp,
    source_timestamp::DATE AS metric_date, metric_date - 1 AS previous_date
FROM silver_prices
