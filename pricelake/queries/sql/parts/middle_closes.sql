-- Twice the median close, which is exact in the prices' own type.
SELECT metric_date, coin_id, vs_currency, len(sorted) AS votes,
    sorted[(votes + 1) // 2] + sorted[votes // 2 + 1] AS twice_median
FROM (
    SELECT metric_date, coin_id, vs_currency, list_sort(list(close)) AS sorted
    FROM closes
    GROUP BY ALL
)
