WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices
SELECT coin_id, vs_currency, price, source_name,
    extracted_at AS source_timestamp, processed_at AS processed_timestamp
FROM prices
WHERE reason IS NULL
