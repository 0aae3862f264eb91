WITH @checked_sources
SELECT *, lower(code) AS member, upper(code) AS vs_currency
FROM (
    SELECT source_name, unnest(range(len(codes)))::INT AS position, unnest(codes) AS code
    FROM checked_sources
)
