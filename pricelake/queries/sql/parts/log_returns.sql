SELECT today.metric_date, today.coin_id, today.vs_currency,
    ln(today.avg_price::DOUBLE / prior.avg_price::DOUBLE) AS log_return
FROM gold_metrics AS today
JOIN gold_metrics AS prior
    ON (prior.coin_id, prior.vs_currency, prior.metric_date + 1)
        = (today.coin_id, today.vs_currency, today.metric_date)
WHERE today.avg_price > 0 AND prior.avg_price > 0
