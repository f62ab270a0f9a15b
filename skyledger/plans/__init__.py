"""Load plans: how each source is staged, validated and loaded into the warehouse."""
