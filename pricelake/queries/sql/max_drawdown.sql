WITH priced AS (
    SELECT *, max(avg_price) OVER (PARTITION BY coin_id, vs_currency ORDER BY metric_date) AS peak,
        ((peak - avg_price) * 10000000000)::HUGEINT / (peak * 10000000000)::HUGEINT AS fall
    FROM gold_metrics
    WHERE avg_price > 0
),
troughs AS (
    SELECT coin_id, vs_currency, fall, peak, metric_date AS trough_date
    FROM priced
    WHERE fall > 0
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, vs_currency ORDER BY fall DESC, metric_date
    ) = 1
)
SELECT coin_id, vs_currency, coalesce(troughs.fall * 100, 0) AS drawdown_pct,
    min(metric_date) FILTER (avg_price = troughs.peak) AS peak_date,
    trough_date,
    min(metric_date) FILTER (metric_date > trough_date AND avg_price >= troughs.peak)
        AS recovery_date
FROM priced LEFT JOIN troughs USING (coin_id, vs_currency)
GROUP BY ALL
