SELECT * FROM gold_metrics ANTI JOIN rebuilt_gold USING (metric_date, coin_id, vs_currency)
UNION ALL BY NAME
SELECT * FROM rebuilt_gold
