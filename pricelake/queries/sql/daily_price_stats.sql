WITH quotes AS (FROM silver_prices), @daily_stats
SELECT * EXCLUDE (total) FROM daily_stats
