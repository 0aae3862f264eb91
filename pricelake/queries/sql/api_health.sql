WITH @checked_attempts,
with_first AS (
    SELECT *, bool_or(attempt = 1 AND is_good)
        OVER (PARTITION BY logical_date, source_name, ordinal) AS first_was_good
    FROM checked_attempts
)
SELECT source_name,
    count(DISTINCT (logical_date, ordinal)) AS request_count,
    count(*) AS attempt_count,
    count(*) FILTER (is_good) AS good,
    count(*) FILTER (http_status IS NULL) AS no_answer,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 400 AND http_status <> 429) AS http_errors,
    count(*) FILTER (http_status < 400 AND NOT is_good) AS bad_bodies,
    count(*) FILTER (attempt = 2 AND is_good AND NOT first_was_good) AS recovered,
    list_sort(list(elapsed_ms))[ceil(0.5 * count(elapsed_ms))::INT] AS p50_ms,
    list_sort(list(elapsed_ms))[ceil(0.95 * count(elapsed_ms))::INT] AS p95_ms
FROM with_first
GROUP BY source_name
