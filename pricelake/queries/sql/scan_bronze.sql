SELECT * FROM bronze_payloads WHERE logical_date = (SELECT max(logical_date) FROM bronze_payloads)
