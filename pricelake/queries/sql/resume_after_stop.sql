WITH @stored_payloads,
payloads AS (
    FROM stored_payloads AS payload
    ANTI JOIN silver_prices AS quote
        ON quote.source_name = payload.source_name AND source_timestamp = extracted_at
),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices,
loadable AS (FROM prices WHERE reason IS NULL),
@payload_quotes, new_quotes AS (FROM payload_quotes), @upserted_silver,
@affected_quotes, quotes AS (FROM affected_quotes), @rebuilt_gold, @upserted_gold
SELECT * FROM upserted_gold
