-- The gold rows of "quotes", each compared with the rebuilt or else the stored day before.
WITH @daily_stats,
ranges AS (FROM daily_stats),
@with_volatility,
compared AS (
    SELECT today.*, coalesce(rebuilt.avg_price, kept.avg_price) AS previous
    FROM with_volatility AS today
    LEFT JOIN (SELECT * REPLACE (metric_date + 1 AS metric_date) FROM daily_stats) AS rebuilt
        USING (metric_date, coin_id, vs_currency)
    LEFT JOIN (SELECT * REPLACE (metric_date + 1 AS metric_date) FROM gold_metrics) AS kept
        USING (metric_date, coin_id, vs_currency)
),
@with_change
SELECT * EXCLUDE (quote_count, total, previous) FROM with_change
