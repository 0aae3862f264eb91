WITH ordered AS (
    SELECT source_name, received_at, coalesce(http_status >= 400, true) AS is_down,
        row_number() OVER history AS step,
        count(*) FILTER (http_status < 400) OVER history AS successes,
        lead(received_at) OVER history AS next_at
    FROM (SELECT DISTINCT * FROM api_responses)
    WINDOW history AS (
        PARTITION BY source_name ORDER BY received_at, logical_date, ordinal, attempt
    )
)
SELECT source_name,
    row_number() OVER (PARTITION BY source_name ORDER BY successes)::INT AS outage_no,
    min(received_at) AS started_at,
    max(received_at) AS last_failure_at,
    count(*) AS failure_count,
    last(next_at ORDER BY step) AS recovered_at
FROM ordered
WHERE is_down
GROUP BY source_name, successes
HAVING count(*) >= 2
