-- Silver after the upsert of "new_quotes".
SELECT * FROM silver_prices
ANTI JOIN new_quotes USING (coin_id, vs_currency, source_name, source_timestamp)
UNION ALL BY NAME
SELECT * FROM new_quotes
