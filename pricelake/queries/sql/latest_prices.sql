SELECT coin_id, vs_currency, price, source_name, source_timestamp,
    date_diff('microsecond', source_timestamp, max(source_timestamp) OVER ()) // 1000000
        AS age_seconds
FROM silver_prices
QUALIFY row_number() OVER (
    PARTITION BY coin_id, vs_currency ORDER BY source_timestamp DESC, source_name
) = 1
