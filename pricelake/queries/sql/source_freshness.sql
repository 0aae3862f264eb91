WITH activity AS (
    SELECT source_name, max(source_timestamp) AS last_quote_at,
        count(DISTINCT source_timestamp) AS snapshots,
        date_diff('microsecond', last_quote_at, max(last_quote_at) OVER ()) // 1000000
            AS age_seconds
    FROM silver_prices
    GROUP BY source_name
)
SELECT source_name, last_quote_at, age_seconds, coalesce(snapshots, 0) AS snapshot_count,
    CASE
        WHEN source_catalog.source_name IS NULL THEN 'uncatalogued'
        WHEN snapshots IS NULL THEN 'silent'
        WHEN age_seconds > 86400 THEN 'stale'
        ELSE 'fresh'
    END AS state
FROM source_catalog FULL JOIN activity USING (source_name)
