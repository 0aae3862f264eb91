WITH @checked_sources
SELECT source_name, base_url || endpoint AS url, array_to_string(ids, ',') AS ids,
    coalesce(array_to_string(codes, ','), '') AS vs_currencies
FROM checked_sources
WHERE provider = 'matrix' AND problem IS NULL
