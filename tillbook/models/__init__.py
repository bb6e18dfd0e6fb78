"""Training, scoring and explaining the forecast ensemble."""
