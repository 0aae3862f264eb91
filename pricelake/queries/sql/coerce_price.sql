WITH @stored_payloads, payloads AS (FROM stored_payloads),
@checked_sources, @documents, @entries, @entry_members, @cells, @prices
SELECT logical_date, source_name, coin_id, vs_currency, position, price, reason FROM prices
