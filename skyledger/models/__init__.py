"""Models trained on flight data. Each is persisted, reloaded for scoring, and reports evaluation metrics."""
