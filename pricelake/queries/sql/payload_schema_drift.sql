WITH @delivered_payloads, payloads AS (FROM delivered_payloads),
@checked_sources, @documents, @entries, @entry_members
SELECT provider, member AS field_name, json_type, count(*) AS occurrences,
    count(DISTINCT source_name) AS source_count,
    min(logical_date) AS first_date, max(logical_date) AS last_date
FROM entry_members
GROUP BY ALL
