WITH points AS (
    SELECT source_timestamp::DATE AS metric_date, coin_id, vs_currency, source_timestamp,
        avg(price::DOUBLE) AS price
    FROM silver_prices
    WHERE price > 0
    GROUP BY ALL
),
spans AS (
    SELECT *, date_diff('microsecond', source_timestamp, coalesce(
        lead(source_timestamp)
            OVER (PARTITION BY metric_date, coin_id, vs_currency ORDER BY source_timestamp),
        (metric_date + 1)::TIMESTAMP
    )) AS micros
    FROM points
)
SELECT metric_date, coin_id, vs_currency, sum(price * micros) / sum(micros) AS weighted_price,
    count(*) AS point_count, sum(micros) / 1e6 AS covered_seconds
FROM spans
GROUP BY ALL
