WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices,
loadable AS (FROM prices WHERE reason IS NULL),
@payload_quotes, new_quotes AS (FROM payload_quotes), @upserted_silver
SELECT * FROM upserted_silver
