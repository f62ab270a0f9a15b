"""Skyledger: load flight operations data into a star schema warehouse and analyse it with Spark."""

__version__ = "0.1.0"
