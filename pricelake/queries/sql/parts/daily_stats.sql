-- The daily aggregates of "quotes". Totals are whole numbers of 1e-10, so nothing is lost.
SELECT source_timestamp::DATE AS metric_date, coin_id, vs_currency,
    count(*) AS quote_count,
    sum((price * 10000000000)::HUGEINT) AS total,
    ((sign(total) * ((2 * abs(total) + quote_count) // (2 * quote_count)))::DECIMAL(20, 0)
        * 0.0000000001)::DECIMAL(20, 10) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price
FROM quotes
GROUP BY metric_date, coin_id, vs_currency
