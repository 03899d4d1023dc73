"""Models trained on the moving averages and persisted independently of the data jobs."""
