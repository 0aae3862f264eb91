-- The catalog with its defaults applied and each source's first problem.
SELECT *,
    CASE provider
        WHEN 'matrix' THEN endpoints.simple_price
        WHEN 'record' THEN endpoints.assets
    END AS endpoint,
    [coin.id FOR coin IN coins_to_track] AS ids,
    coalesce([code FOR code IN vs_currencies IF code IS NOT NULL], ['usd']) AS codes,
    coalesce(rate_limit.sleep_seconds_min, 1.0) AS pause_seconds,
    CASE
        WHEN base_url IS NULL THEN 'no_base_url'
        WHEN coalesce(len(ids), 0) = 0 THEN 'no_coins'
        WHEN provider IS NULL OR provider NOT IN ('matrix', 'record') THEN 'unsupported_provider'
        WHEN coalesce(endpoint, '') = '' THEN 'no_endpoint'
        WHEN list_count(ids) < len(ids) THEN 'bad_entry'
        WHEN provider = 'matrix' AND len(codes) < len(vs_currencies) THEN 'bad_entry'
    END AS problem
FROM source_catalog
