SELECT layer, day, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, logical_date AS day FROM bronze_payloads
    UNION ALL SELECT 'silver', source_timestamp::DATE FROM silver_prices
    UNION ALL SELECT 'gold', metric_date FROM gold_metrics
)
GROUP BY ALL
