WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells
SELECT logical_date, source_name, coin_id, vs_currency, position, json_type
FROM cells
WHERE NOT is_skipped
