WITH period AS (
    SELECT unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY))::DATE
        AS day
    FROM bronze_payloads
),
missing AS (
    SELECT source_name, logical_date,
        logical_date - row_number() OVER (PARTITION BY source_name ORDER BY logical_date)::INT
            AS run
    FROM (
        SELECT source_name, unnest((SELECT list(day) FROM period)) AS logical_date
        FROM source_catalog
    )
    ANTI JOIN bronze_payloads USING (logical_date, source_name)
)
SELECT source_name, min(logical_date) AS first_date, max(logical_date) AS last_date,
    count(*)::INT AS day_count, max(logical_date) = (SELECT max(day) FROM period) AS ongoing
FROM missing
GROUP BY source_name, run
