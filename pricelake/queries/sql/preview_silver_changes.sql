WITH @winning_updates
SELECT coin_id, vs_currency, source_name, source_timestamp,
    silver_prices.price AS old_price,
    winning_updates.price AS new_price,
    CASE
        WHEN old_price IS NULL THEN 'insert'
        WHEN old_price = new_price THEN 'unchanged'
        ELSE 'update'
    END AS change
FROM winning_updates
LEFT JOIN silver_prices USING (coin_id, vs_currency, source_name, source_timestamp)
