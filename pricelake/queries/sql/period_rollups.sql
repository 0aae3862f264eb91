WITH periods AS (
    SELECT grain, date_trunc(grain, metric_date)::DATE AS period_start, coin_id, vs_currency,
        count(*)::INT AS day_count,
        sum((avg_price * 10000000000)::HUGEINT) AS total,
        min(min_price) AS min_price, max(max_price) AS max_price,
        arg_min(avg_price, metric_date) AS first_price,
        arg_max(avg_price, metric_date) AS last_price
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM gold_metrics)
    WHERE avg_price IS NOT NULL
    GROUP BY ALL
)
SELECT grain, period_start, coin_id, vs_currency, day_count,
    ((sign(total) * ((2 * abs(total) + day_count) // (2 * day_count)))::DECIMAL(20, 0)
        * 0.0000000001)::DECIMAL(20, 10) AS avg_price,
    min_price, max_price, first_price, last_price
FROM periods
