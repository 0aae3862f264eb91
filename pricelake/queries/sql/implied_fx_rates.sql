WITH @usd_rates
SELECT * FROM usd_rates
