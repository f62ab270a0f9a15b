"""Jobs that correct, enrich or summarise the data written by the insert-only loads."""
