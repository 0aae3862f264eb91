-- The decoded JSON of the supported sources' rows in "payloads"; null where it is invalid.
SELECT * EXCLUDE (once, twice), CASE WHEN json_valid(twice) THEN twice END AS document
FROM (
    SELECT payloads.*, provider, codes,
        CASE WHEN json_valid(raw_json_payload) THEN raw_json_payload END AS once,
        CASE WHEN json_type(once) = 'VARCHAR' THEN once ->> '$' ELSE once END AS twice
    FROM payloads JOIN checked_sources USING (source_name)
    WHERE provider IN ('matrix', 'record')
)
