"""Multi-step plans: the full-refresh pipeline, dashboard requests and analyst reviews."""
