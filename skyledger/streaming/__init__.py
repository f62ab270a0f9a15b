"""Structured Streaming jobs that incrementally update stored tables.

These jobs handle arbitrarily late data, so none uses a watermark to drop rows. Each batch is merged
into a stored table exactly once, so a job can stop at any point and resume from its storage location.
"""
