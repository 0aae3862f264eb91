WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices, @rejections
SELECT * FROM rejections
