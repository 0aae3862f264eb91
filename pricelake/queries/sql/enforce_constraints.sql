SELECT DISTINCT update_id,
    CASE
        WHEN coin_id IS NULL THEN 'null_coin_id'
        WHEN vs_currency IS NULL THEN 'null_vs_currency'
        WHEN price IS NULL THEN 'null_price'
        WHEN source_name IS NULL THEN 'null_source_name'
        WHEN source_timestamp IS NULL THEN 'null_source_timestamp'
        WHEN length(vs_currency) > 10 THEN 'long_currency'
        WHEN NOT isfinite(price) THEN 'price_not_finite'
        WHEN abs(price) >= 1e10 THEN 'price_out_of_range'
    END AS reason
FROM price_updates
WHERE reason IS NOT NULL
