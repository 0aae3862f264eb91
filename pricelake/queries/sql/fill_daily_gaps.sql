WITH known AS (FROM gold_metrics WHERE avg_price IS NOT NULL),
calendar AS (
    SELECT coin_id, vs_currency,
        unnest(generate_series(min(metric_date), max(metric_date), INTERVAL 1 DAY))::DATE AS day
    FROM known
    GROUP BY coin_id, vs_currency
)
SELECT day AS metric_date, known.coin_id, known.vs_currency, avg_price,
    (day - known.metric_date)::INT AS age_days
FROM calendar ASOF JOIN known
    ON known.coin_id = calendar.coin_id AND known.vs_currency = calendar.vs_currency
    AND known.metric_date <= day
