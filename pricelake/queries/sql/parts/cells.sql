-- One row per entry and currency that is looked up, with what was found there.
SELECT wanted.*, json_type,
    CASE
        WHEN json_type = 'boolean' THEN (content = 'true')::DOUBLE
        WHEN regexp_full_match(content, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN content::DOUBLE
    END AS number,
    coalesce(json_type, 'null') = 'null' OR wanted.provider = 'record' AND coalesce(
        CASE WHEN json_type = 'string' THEN content = ''
        ELSE number = 0 OR content IN ('[]', '{}') END, false
    ) AS is_skipped
FROM (
    SELECT * EXCLUDE (entry, codes),
        CASE provider WHEN 'record' THEN 'priceUsd' ELSE lower(code) END AS member,
        upper(code) AS vs_currency
    FROM (
        SELECT *,
            unnest(CASE provider WHEN 'record' THEN ['usd'] ELSE codes END) AS code,
            unnest(range(CASE provider WHEN 'record' THEN 1 ELSE len(codes) END))::INT AS position
        FROM entries
        WHERE entry IS NOT NULL
    )
) AS wanted
LEFT JOIN entry_members AS found
    ON (found.logical_date, found.source_name, found.coin_id, found.member)
        = (wanted.logical_date, wanted.source_name, wanted.coin_id, wanted.member)
    AND found.delivery_id IS NOT DISTINCT FROM wanted.delivery_id
