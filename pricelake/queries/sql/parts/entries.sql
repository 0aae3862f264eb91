-- One row per document and coin. The last of repeated keys counts.
SELECT documents.* EXCLUDE (document, raw_json_payload),
    item.key AS coin_id,
    CASE WHEN item.type = 'OBJECT' THEN item.value END AS entry
FROM documents, json_each(CASE WHEN json_type(document) = 'OBJECT' THEN document END) AS item
QUALIFY item.id = max(item.id) OVER (PARTITION BY logical_date, source_name, delivery_id, item.key)
