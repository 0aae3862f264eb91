SELECT metric_date, vs_currency,
    CASE WHEN daily_change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
    row_number() OVER (
        PARTITION BY metric_date, vs_currency, side ORDER BY abs(daily_change_pct) DESC, coin_id
    )::INT AS place,
    coin_id, daily_change_pct, avg_price
FROM gold_metrics
WHERE daily_change_pct <> 0
QUALIFY place <= 10
