WITH @checked_sources, @checked_attempts,
runs AS (
    SELECT *, unnest((SELECT list(DISTINCT logical_date) FROM api_responses)) AS logical_date
    FROM checked_sources
),
requests AS (
    SELECT logical_date, source_name, provider,
        unnest(range(CASE provider WHEN 'matrix' THEN 1 ELSE len(ids) END))::INT AS ordinal
    FROM runs
    WHERE problem IS NULL
),
answers AS (
    SELECT logical_date, source_name, ordinal, arg_min(body, attempt) AS body
    FROM checked_attempts
    WHERE is_good AND attempt IN (1, 2)
    GROUP BY ALL
)
SELECT logical_date, source_name, problem AS reason, NULL::INT AS failed_ordinal
FROM runs
WHERE problem IS NOT NULL
UNION ALL
SELECT logical_date, source_name,
    arg_min(CASE WHEN body IS NULL THEN 'request_failed' ELSE 'bad_envelope' END, ordinal),
    min(ordinal)
FROM requests LEFT JOIN answers USING (logical_date, source_name, ordinal)
WHERE body IS NULL OR provider = 'record' AND json_type(body) <> 'OBJECT'
GROUP BY ALL
