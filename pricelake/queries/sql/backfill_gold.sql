WITH quotes AS (FROM silver_prices), @rebuilt_gold, @upserted_gold
SELECT * FROM upserted_gold
