SELECT logical_date, source_name, NULL AS coin_id, NULL AS vs_currency, 'bad_payload' AS reason
FROM documents
WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
UNION
SELECT logical_date, source_name, coin_id, NULL, 'bad_entry'
FROM entries
WHERE entry IS NULL AND (provider = 'record' OR len(codes) > 0)
UNION
SELECT logical_date, source_name, coin_id, vs_currency, reason
FROM prices
WHERE reason IS NOT NULL
