WITH quotes AS (FROM silver_prices), @daily_stats, ranges AS (FROM daily_stats), @with_volatility
SELECT metric_date, coin_id, vs_currency, volatility_pct FROM with_volatility
