"""Read-only reports on prices, markets, sources and data quality in bronze, silver and gold."""
