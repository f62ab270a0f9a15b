"""Analyses that need the operational tables' exact timestamps and bookings, which the star schema lacks."""
