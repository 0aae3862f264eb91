SELECT *, strftime(metric_date, '%Y-%m') AS export_month FROM gold_metrics
