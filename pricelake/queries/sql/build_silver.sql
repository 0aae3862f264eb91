WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices, @rejections,
loadable AS (FROM prices ANTI JOIN rejections USING (logical_date)),
@payload_quotes, new_quotes AS (FROM payload_quotes), @upserted_silver
SELECT * FROM upserted_silver
