WITH quotes AS (FROM silver_prices), @daily_stats,
compared AS (
    SELECT daily_stats.*, kept.avg_price AS previous
    FROM daily_stats
    LEFT JOIN (SELECT * REPLACE (metric_date + 1 AS metric_date) FROM gold_metrics) AS kept
        USING (metric_date, coin_id, vs_currency)
),
@with_change
SELECT metric_date, coin_id, vs_currency, daily_change_pct FROM with_change
