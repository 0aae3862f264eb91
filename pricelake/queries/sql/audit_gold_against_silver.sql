WITH quotes AS (FROM silver_prices), @daily_stats,
kept AS (FROM gold_metrics SEMI JOIN daily_stats USING (metric_date))
SELECT metric_date, coin_id, vs_currency,
    CASE
        WHEN kept.coin_id IS NULL THEN 'missing'
        WHEN fresh.coin_id IS NULL THEN 'orphan'
        ELSE 'stale'
    END AS finding,
    kept.avg_price AS stored_avg, fresh.avg_price AS silver_avg,
    coalesce(quote_count, 0) AS quote_count
FROM daily_stats AS fresh FULL JOIN kept USING (metric_date, coin_id, vs_currency)
WHERE (kept.avg_price = fresh.avg_price AND kept.min_price = fresh.min_price
    AND kept.max_price = fresh.max_price) IS NOT TRUE
