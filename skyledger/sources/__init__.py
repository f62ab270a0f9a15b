"""The three sources (flight feed, operational database, weather service) and their readers."""
