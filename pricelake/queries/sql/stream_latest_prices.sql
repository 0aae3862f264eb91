WITH @winning_updates
SELECT coin_id, vs_currency, price, source_name, source_timestamp, update_id
FROM winning_updates
QUALIFY row_number() OVER (
    PARTITION BY coin_id, vs_currency ORDER BY source_timestamp DESC, update_id DESC
) = 1
