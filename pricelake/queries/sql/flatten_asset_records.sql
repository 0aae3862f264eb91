WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices
SELECT logical_date, source_name, coin_id, vs_currency, price, extracted_at
FROM prices
WHERE provider = 'record' AND price IS NOT NULL
