"""Graph analyses of flight data: route networks, journeys, delay propagation and carrier resolution."""
