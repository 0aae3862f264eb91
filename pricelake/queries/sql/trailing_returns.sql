WITH priced AS (FROM gold_metrics WHERE avg_price > 0),
bases AS (
    SELECT metric_date + days AS metric_date, coin_id, vs_currency, days, avg_price AS base
    FROM (SELECT *, unnest([7, 30, 90]) AS days FROM priced)
),
changes AS (
    SELECT *, (avg_price - base)::DOUBLE / base::DOUBLE * 100 AS change
    FROM priced LEFT JOIN bases USING (metric_date, coin_id, vs_currency)
)
SELECT metric_date, coin_id, vs_currency,
    max(change) FILTER (days = 7) AS change_7d_pct,
    max(change) FILTER (days = 30) AS change_30d_pct,
    max(change) FILTER (days = 90) AS change_90d_pct
FROM changes
GROUP BY ALL
