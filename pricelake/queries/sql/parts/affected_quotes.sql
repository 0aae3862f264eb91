-- The quotes in the series of "new_quotes", on their days and the days after.
SELECT * FROM upserted_silver AS quote
SEMI JOIN (
    SELECT coin_id, vs_currency, source_timestamp::DATE + unnest([0, 1]) AS day FROM new_quotes
) AS touched
    ON (touched.coin_id, touched.vs_currency, touched.day)
        = (quote.coin_id, quote.vs_currency, quote.source_timestamp::DATE)
