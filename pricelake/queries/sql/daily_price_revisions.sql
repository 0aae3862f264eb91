WITH dated AS (
    SELECT coin_id, vs_currency, price, source_timestamp::DATE AS metric_date,
        CASE WHEN processed_timestamp::DATE > metric_date THEN processed_timestamp::DATE
            ELSE metric_date END AS arrived_on
    FROM silver_prices
), versions AS (
    SELECT metric_date, coin_id, vs_currency, known_on,
        count(*) AS quote_count,
        sum((price * 10000000000)::HUGEINT) AS total,
        ((sign(total) * ((2 * abs(total) + quote_count) // (2 * quote_count)))::DECIMAL(20, 0)
            * 0.0000000001)::DECIMAL(20, 10) AS avg_price,
        min(price) AS min_price,
        max(price) AS max_price
    FROM (SELECT DISTINCT metric_date, coin_id, vs_currency, arrived_on AS known_on FROM dated)
    JOIN dated USING (metric_date, coin_id, vs_currency)
    WHERE arrived_on <= known_on
    GROUP BY metric_date, coin_id, vs_currency, known_on
)
SELECT * EXCLUDE (total),
    (row_number() OVER history)::INTEGER AS revision,
    lag(avg_price) OVER history AS previous_avg,
    lead(known_on) OVER history AS superseded_on
FROM versions
WINDOW history AS (PARTITION BY metric_date, coin_id, vs_currency ORDER BY known_on)
