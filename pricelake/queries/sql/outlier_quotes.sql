WITH centred AS (
    SELECT *, count(*) OVER day AS n,
        list_sort(list(price) OVER day) AS sorted,
        (sorted[(n + 1) // 2] + sorted[n // 2 + 1]) * 0.5 AS middle
    FROM silver_prices
    WINDOW day AS (PARTITION BY source_timestamp::DATE, coin_id, vs_currency)
),
scaled AS (
    SELECT * EXCLUDE (sorted),
        list_sort(list(abs(price - middle)) OVER day) AS distances,
        (distances[(n + 1) // 2] + distances[n // 2 + 1]) * 0.5 AS spread
    FROM centred
    WINDOW day AS (PARTITION BY source_timestamp::DATE, coin_id, vs_currency)
)
SELECT coin_id, vs_currency, source_name, source_timestamp, price,
    middle::DOUBLE AS median_price, spread::DOUBLE AS mad
FROM scaled
WHERE n >= 5 AND spread > 0 AND abs(price - middle) > 10 * spread
