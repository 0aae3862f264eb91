WITH @log_returns
SELECT metric_date, coin_id, vs_currency, (count(*) OVER month)::INT AS return_count,
    stddev_samp(log_return) OVER month * sqrt(365) AS annual_volatility
FROM log_returns
WINDOW month AS (
    PARTITION BY coin_id, vs_currency ORDER BY metric_date RANGE INTERVAL 29 DAY PRECEDING
)
