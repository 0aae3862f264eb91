-- One row per entry and member. The last of repeated keys counts.
SELECT entries.* EXCLUDE (entry),
    item.key AS member,
    item.value ->> '$' AS content,
    CASE item.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(item.type)
    END AS json_type
FROM entries, json_each(entry) AS item
QUALIFY item.id = max(item.id)
    OVER (PARTITION BY logical_date, source_name, delivery_id, coin_id, item.key)
