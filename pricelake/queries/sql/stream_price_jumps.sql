SELECT *, (price - previous_price)::DOUBLE / previous_price::DOUBLE * 100 AS jump_pct
FROM (
    SELECT coin_id, vs_currency, source_name, source_timestamp, price,
        lag(source_timestamp) OVER feed AS previous_at, lag(price) OVER feed AS previous_price
    FROM silver_prices
    WHERE price > 0
    WINDOW feed AS (PARTITION BY coin_id, vs_currency, source_name ORDER BY source_timestamp)
)
WHERE abs(price - previous_price) * 5 > previous_price
