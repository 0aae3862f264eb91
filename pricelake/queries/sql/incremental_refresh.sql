WITH @delivered_payloads, payloads AS (FROM delivered_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices,
loadable AS (FROM prices WHERE reason IS NULL),
@payload_quotes, new_quotes AS (FROM payload_quotes), @upserted_silver,
quotes AS (
    FROM upserted_silver
    WHERE source_timestamp::DATE IN (SELECT source_timestamp::DATE + unnest([0, 1]) FROM new_quotes)
),
@rebuilt_gold, @upserted_gold
SELECT * FROM upserted_gold
