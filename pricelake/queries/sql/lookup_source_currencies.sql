WITH @checked_sources
SELECT logical_date, source_name, provider,
    coalesce(array_to_string(coalesce(codes, ['usd']), ','), '') AS currencies
FROM bronze_payloads LEFT JOIN checked_sources USING (source_name)
