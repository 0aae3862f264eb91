WITH @usd_rates,
valued AS (
    SELECT metric_date, coin_id,
        price::DOUBLE / CASE vs_currency WHEN 'USD' THEN 1 ELSE units_per_usd END AS usd_value
    FROM (SELECT *, source_timestamp::DATE AS metric_date FROM silver_prices WHERE price > 0)
    LEFT JOIN usd_rates USING (metric_date, vs_currency)
)
SELECT metric_date, coin_id, median(usd_value) AS usd_price,
    count(usd_value) AS converted, count(*) - count(usd_value) AS unconverted
FROM valued
GROUP BY ALL
