"""Sources and sinks for market data and results: warehouses, files, stored tables and CSV."""
