WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices,
offered AS (
    SELECT DISTINCT logical_date, source_name, coin_id, vs_currency, price
    FROM prices
    WHERE reason IS NULL
),
held AS (
    SELECT logical_date, payloads.source_name, coin_id, vs_currency, price AS held_price
    FROM payloads JOIN silver_prices AS quote
        ON quote.source_name = payloads.source_name AND source_timestamp = extracted_at
)
SELECT logical_date, source_name,
    count(*) FILTER (price = held_price) AS matching,
    count(*) FILTER (price <> held_price) AS differing,
    count(price) FILTER (held_price IS NULL) AS unloaded,
    count(held_price) FILTER (price IS NULL) AS silver_only
FROM payloads
LEFT JOIN (FROM offered FULL JOIN held USING (logical_date, source_name, coin_id, vs_currency))
    USING (logical_date, source_name)
GROUP BY ALL
