-- One silver row per key of "loadable". The highest delivery wins, and then the latest date.
SELECT coin_id, vs_currency, price, source_name,
    extracted_at AS source_timestamp, processed_at AS processed_timestamp
FROM loadable
QUALIFY row_number() OVER (
    PARTITION BY coin_id, vs_currency, source_name, extracted_at
    ORDER BY delivery_id DESC, logical_date DESC, position DESC
) = 1
