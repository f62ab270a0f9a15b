"""Reports over the warehouse's facts.

Each report takes facts with their dimension attributes, either from a stored warehouse
(`warehouse.views.get_flight_details`) or directly from the sources (`plans.preview`). Facts are
always aggregated first, so ranks and running totals are computed at airline, airport or day grain
rather than over individual flights.
"""
