"""Jobs that fit statistical models to market data, with the same interface as ``plans`` jobs."""
