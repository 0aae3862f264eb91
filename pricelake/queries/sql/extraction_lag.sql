SELECT logical_date, (extracted_at::DATE - logical_date)::INT AS lag_days,
    count(*) AS delivery_count,
    count(DISTINCT source_name) AS source_count,
    count(*) FILTER (landed_at::DATE > extracted_at::DATE) AS late_count,
    floor(max(date_diff('microsecond', extracted_at, landed_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM landed_payloads)
GROUP BY ALL
