WITH @checked_sources
SELECT source_name, ordinal, asset_id, base_url || endpoint || '/' || asset_id AS url
FROM (
    SELECT *, unnest(range(len(ids)))::INT AS ordinal, unnest(ids) AS asset_id
    FROM checked_sources
    WHERE provider = 'record' AND problem IS NULL
)
