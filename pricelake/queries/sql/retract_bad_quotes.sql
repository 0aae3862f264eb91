WITH condemned AS (
    SELECT coin_id, vs_currency, source_name, source_timestamp
    FROM quote_reviews
    WHERE is_bad IS NOT NULL
    GROUP BY ALL
    HAVING arg_max(is_bad, review_id)
), lost AS (
    SELECT source_timestamp::DATE AS metric_date, coin_id, vs_currency
    FROM silver_prices
    SEMI JOIN condemned USING (coin_id, vs_currency, source_name, source_timestamp)
), quotes AS (
    FROM (SELECT *, source_timestamp::DATE AS day FROM silver_prices)
    ANTI JOIN condemned USING (coin_id, vs_currency, source_name, source_timestamp)
    SEMI JOIN (SELECT metric_date + unnest([0, 1]) AS day, coin_id, vs_currency FROM lost)
        USING (day, coin_id, vs_currency)
),
@daily_stats,
ranges AS (FROM daily_stats),
@with_volatility,
untouched AS (
    FROM gold_metrics
    ANTI JOIN lost USING (metric_date, coin_id, vs_currency)
    ANTI JOIN daily_stats USING (metric_date, coin_id, vs_currency)
), compared AS (
    FROM with_volatility
    LEFT JOIN (
        SELECT metric_date + 1 AS metric_date, coin_id, vs_currency, avg_price AS previous
        FROM (FROM untouched UNION ALL BY NAME FROM daily_stats)
    ) USING (metric_date, coin_id, vs_currency)
),
@with_change
SELECT * FROM untouched
UNION ALL BY NAME
SELECT * EXCLUDE (quote_count, total, previous) FROM with_change
