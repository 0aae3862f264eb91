WITH @log_returns,
paired AS (
    SELECT *, avg(log_return) OVER (PARTITION BY metric_date) AS market
    FROM log_returns
    WHERE vs_currency = 'USD'
)
SELECT coin_id, count(*)::INT AS return_count,
    covar_pop(log_return, market) / nullif(var_pop(market), 0) AS beta,
    nullif(corr(log_return, market), 'NaN') AS correlation
FROM paired
GROUP BY coin_id
HAVING return_count >= 20
