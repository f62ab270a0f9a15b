"""Shared DataFrame operators, designed for skewed data where a single key may hold most rows."""
