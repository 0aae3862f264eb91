WITH compared AS (
    SELECT metric_date, coin_id, vs_currency,
        today.daily_change_pct AS old_change_pct,
        (today.avg_price * 10000000000)::HUGEINT AS total,
        1 AS quote_count,
        prior.avg_price AS previous
    FROM gold_metrics AS today
    LEFT JOIN (SELECT * REPLACE (metric_date + 1 AS metric_date) FROM gold_metrics) AS prior
        USING (metric_date, coin_id, vs_currency)
    WHERE today.avg_price IS NOT NULL
),
@with_change
SELECT metric_date, coin_id, vs_currency, old_change_pct, daily_change_pct AS new_change_pct
FROM with_change
WHERE old_change_pct IS DISTINCT FROM daily_change_pct
