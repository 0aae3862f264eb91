WITH @delivered_payloads, payloads AS (FROM delivered_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices,
loadable AS (FROM prices WHERE reason IS NULL),
@payload_quotes
SELECT * FROM payload_quotes
