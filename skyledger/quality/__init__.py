"""Data quality checks that report source errors and values that a load would silently change."""
