WITH @closes, @middle_closes,
ratios AS (
    SELECT source_name, 2 * close::DOUBLE / twice_median::DOUBLE AS ratio
    FROM closes JOIN middle_closes USING (metric_date, coin_id, vs_currency)
    WHERE votes >= 3
)
SELECT source_name, count(*) AS compared, median(ratio) AS median_ratio,
    list_sort(list(ratio))[ceil(0.25 * count(*))::INT] AS low_ratio,
    list_sort(list(ratio))[ceil(0.75 * count(*))::INT] AS high_ratio
FROM ratios
GROUP BY source_name
