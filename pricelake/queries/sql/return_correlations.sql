WITH @log_returns,
chosen AS (
    FROM log_returns
    SEMI JOIN (
        SELECT coin_id FROM silver_prices GROUP BY coin_id ORDER BY count(*) DESC, coin_id LIMIT 50
    ) USING (coin_id)
    WHERE vs_currency = 'USD'
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*)::INT AS day_count,
    nullif(corr(a.log_return, b.log_return), 'NaN') AS correlation
FROM chosen AS a JOIN chosen AS b ON a.metric_date = b.metric_date AND a.coin_id < b.coin_id
GROUP BY ALL
HAVING day_count >= 20
