"""Activity reports by location and time of day."""
