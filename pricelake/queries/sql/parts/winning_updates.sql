-- The highest valid update of each quote key.
SELECT * REPLACE (round(price::VARCHAR::DECIMAL(38, 28), 10)::DECIMAL(20, 10) AS price)
FROM price_updates
WHERE coin_id IS NOT NULL AND source_name IS NOT NULL AND source_timestamp IS NOT NULL
    AND length(vs_currency) <= 10 AND abs(price) < 1e10
QUALIFY row_number() OVER (
    PARTITION BY coin_id, vs_currency, source_name, source_timestamp ORDER BY update_id DESC
) = 1
