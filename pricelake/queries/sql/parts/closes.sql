-- Each source's latest positive price per day and series.
SELECT source_timestamp::DATE AS metric_date, coin_id, vs_currency, source_name,
    arg_max(price, source_timestamp) AS close
FROM silver_prices
WHERE price > 0
GROUP BY ALL
