WITH quotes AS (FROM silver_prices), @rebuilt_gold
SELECT * FROM rebuilt_gold
