SELECT metric_date, coin_id, vs_currency,
    avg(avg_price) OVER week AS avg_7d,
    avg(avg_price) OVER month AS avg_30d,
    (count(*) OVER week)::INT AS days_7d,
    (count(*) OVER month)::INT AS days_30d,
    sign(sum(avg_price) OVER week * days_30d - sum(avg_price) OVER month * days_7d)::INT AS trend
FROM gold_metrics
WHERE avg_price > 0
WINDOW
    history AS (PARTITION BY coin_id, vs_currency ORDER BY metric_date),
    week AS (history RANGE INTERVAL 6 DAY PRECEDING),
    month AS (history RANGE INTERVAL 29 DAY PRECEDING)
