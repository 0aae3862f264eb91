WITH quotes AS (
    FROM silver_prices
    WHERE source_timestamp::DATE = (SELECT max(source_timestamp)::DATE FROM silver_prices)
),
@rebuilt_gold, @upserted_gold,
overflows AS (
    FROM rebuilt_gold WHERE daily_change_pct IS NULL OR volatility_pct IS NULL AND min_price <> 0
)
SELECT * FROM upserted_gold WHERE NOT EXISTS (FROM overflows)
UNION ALL
SELECT * FROM gold_metrics WHERE EXISTS (FROM overflows)
