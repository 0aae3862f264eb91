SELECT * FROM (
    SELECT *, NULL::BIGINT AS delivery_id FROM bronze_payloads
    UNION ALL BY NAME
    SELECT * EXCLUDE (landed_at) FROM landed_payloads WHERE json_valid(raw_json_payload)
)
QUALIFY row_number() OVER (
    PARTITION BY logical_date, source_name
    ORDER BY extracted_at DESC NULLS LAST, delivery_id DESC NULLS LAST
) = 1
