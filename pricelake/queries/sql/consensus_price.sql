WITH @closes, @middle_closes
SELECT metric_date, coin_id, vs_currency, twice_median::DOUBLE / 2 AS consensus,
    votes AS source_count,
    count(*) FILTER (abs(2 * close - twice_median) * 100 <= twice_median) AS agreeing_count
FROM closes JOIN middle_closes USING (metric_date, coin_id, vs_currency)
GROUP BY ALL
