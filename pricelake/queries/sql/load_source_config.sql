WITH @checked_sources
SELECT source_name, provider, problem, coalesce(len(ids), 0)::INT AS coin_count,
    coalesce(array_to_string(codes, ','), '') AS currencies, pause_seconds
FROM checked_sources
