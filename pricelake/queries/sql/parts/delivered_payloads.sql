SELECT DISTINCT *, landed_at AS processed_at FROM landed_payloads
