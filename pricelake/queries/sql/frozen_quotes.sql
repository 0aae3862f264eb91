WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY coin_id, vs_currency, source_name ORDER BY source_timestamp)
        - row_number() OVER (
            PARTITION BY coin_id, vs_currency, source_name, price ORDER BY source_timestamp
        ) AS run,
        max(source_timestamp) OVER (PARTITION BY coin_id, vs_currency, source_name) AS feed_end
    FROM silver_prices
)
SELECT coin_id, vs_currency, source_name,
    min(source_timestamp) AS first_at, max(source_timestamp) AS last_at,
    price, count(*) AS quote_count, last_at = feed_end AS ongoing
FROM numbered
GROUP BY coin_id, vs_currency, source_name, price, run, feed_end
HAVING quote_count >= 3 AND last_at >= first_at + INTERVAL 24 HOUR
