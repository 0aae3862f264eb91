WITH ranges AS (
    SELECT time_bucket(INTERVAL 6 HOUR, source_timestamp) - to_hours(back) AS period_start,
        coin_id, vs_currency,
        count(*) AS quote_count, min(price) AS min_price, max(price) AS max_price
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM silver_prices)
    GROUP BY ALL
),
@with_volatility
SELECT * FROM with_volatility
