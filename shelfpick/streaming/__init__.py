"""Long-running jobs. Each starts a Structured Streaming query that can be stopped and resumed."""
