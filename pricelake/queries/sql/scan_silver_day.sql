SELECT * FROM silver_prices
WHERE source_timestamp::DATE = (SELECT max(source_timestamp)::DATE FROM silver_prices)
