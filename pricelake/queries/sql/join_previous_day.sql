WITH quotes AS (FROM silver_prices), @daily_stats
SELECT metric_date, coin_id, vs_currency, daily_stats.avg_price, kept.avg_price AS stored_previous
FROM daily_stats
LEFT JOIN (SELECT * REPLACE (metric_date + 1 AS metric_date) FROM gold_metrics) AS kept
    USING (metric_date, coin_id, vs_currency)
