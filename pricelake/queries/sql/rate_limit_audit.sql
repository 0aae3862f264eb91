WITH loads AS (
    SELECT source_name, received_at, count(*) OVER (
        PARTITION BY source_name ORDER BY epoch_us(received_at) RANGE 59999999 PRECEDING
    ) AS minute_load
    FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT source_name, rate_limit.requests_per_minute AS requests_per_minute,
    max(minute_load) AS peak_load,
    first(received_at ORDER BY minute_load DESC, received_at) AS peak_at,
    sum((minute_load > rate_limit.requests_per_minute)::INT)::BIGINT AS over_limit
FROM loads LEFT JOIN source_catalog USING (source_name)
GROUP BY ALL
