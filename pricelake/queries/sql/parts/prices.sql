-- The cells that are not skipped, as prices or with the reason why silver refuses them.
SELECT *,
    CASE WHEN abs(number) < 1e10
        THEN round(number::VARCHAR::DECIMAL(38, 28), 10)::DECIMAL(20, 10)
    END AS price,
    CASE
        WHEN number IS NULL THEN 'not_numeric'
        WHEN abs(number) >= 1e10 THEN 'out_of_range'
        WHEN length(vs_currency) > 10 THEN 'long_currency'
        WHEN extracted_at IS NULL THEN 'no_timestamp'
    END AS reason
FROM cells
WHERE NOT is_skipped
