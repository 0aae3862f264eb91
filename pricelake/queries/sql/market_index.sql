WITH priced AS (FROM gold_metrics WHERE avg_price > 0),
days AS (
    SELECT metric_date, vs_currency,
        count(*) FILTER (today.avg_price > prior.avg_price) AS rising,
        count(*) FILTER (today.avg_price < prior.avg_price) AS falling,
        count(*) FILTER (today.avg_price = prior.avg_price) AS flat,
        coalesce(avg(today.avg_price::DOUBLE / prior.avg_price::DOUBLE), 1) AS day_factor
    FROM priced AS today
    LEFT JOIN (SELECT * REPLACE (metric_date + 1 AS metric_date) FROM priced) AS prior
        USING (metric_date, coin_id, vs_currency)
    GROUP BY ALL
)
SELECT *,
    100 * product(day_factor) OVER (PARTITION BY vs_currency ORDER BY metric_date) AS index_level
FROM days
