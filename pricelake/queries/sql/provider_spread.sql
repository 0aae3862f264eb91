WITH @closes
SELECT metric_date, coin_id, vs_currency, count(*) AS source_count,
    first(source_name ORDER BY close, source_name) AS low_source, min(close) AS low_price,
    first(source_name ORDER BY close DESC, source_name) AS high_source, max(close) AS high_price,
    (max(close) - min(close))::DOUBLE / min(close)::DOUBLE * 100 AS spread_pct
FROM closes
GROUP BY ALL
HAVING source_count >= 2
