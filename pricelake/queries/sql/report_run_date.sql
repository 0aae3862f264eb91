WITH run AS (
    SELECT max(logical_date) AS run_date FROM bronze_payloads
    WHERE logical_date IN (SELECT source_timestamp::DATE FROM silver_prices)
), landed AS (
    SELECT run_date, source_name, raw_json_payload, extracted_at
    FROM bronze_payloads JOIN run ON logical_date = run_date
), quoted AS (
    SELECT run_date, source_name,
        count(*) AS quote_count,
        count(DISTINCT (quote.coin_id, quote.vs_currency)) AS series_count,
        count(DISTINCT (quote.coin_id, quote.vs_currency)) FILTER (metric_date IS NULL)
            AS series_without_gold,
        min(source_timestamp) AS first_quote_at,
        max(source_timestamp) AS last_quote_at
    FROM silver_prices AS quote
    JOIN run ON source_timestamp::DATE = run_date
    LEFT JOIN gold_metrics AS gold
        ON (metric_date, gold.coin_id, gold.vs_currency)
            = (run_date, quote.coin_id, quote.vs_currency)
    GROUP BY run_date, source_name
)
SELECT run_date, source_name, raw_json_payload, extracted_at,
    coalesce(quote_count, 0) AS quote_count,
    coalesce(series_count, 0) AS series_count,
    coalesce(series_without_gold, 0) AS series_without_gold,
    first_quote_at, last_quote_at
FROM landed FULL JOIN quoted USING (run_date, source_name)
