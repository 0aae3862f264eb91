SELECT *, NULL::BIGINT AS delivery_id, TIMESTAMP '2024-04-01' AS processed_at
FROM bronze_payloads
