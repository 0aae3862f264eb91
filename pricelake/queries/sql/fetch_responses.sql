WITH @checked_sources, @checked_attempts,
requests AS (
    SELECT logical_date, source_name, ordinal,
        CASE WHEN bool_or(attempt = 1 AND is_good) THEN 1 ELSE 2 END AS attempt
    FROM checked_attempts
    GROUP BY ALL
)
SELECT logical_date, source_name, ordinal, attempt AS attempts,
    coalesce(is_good, false) AS succeeded, http_status, CASE WHEN is_good THEN body END AS body,
    coalesce(pause_seconds, 1.0) + 10 * (attempt - 1) AS wait_seconds
FROM requests
LEFT JOIN checked_attempts USING (logical_date, source_name, ordinal, attempt)
LEFT JOIN checked_sources USING (source_name)
