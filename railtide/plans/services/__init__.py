"""Jobs that monitor the departure services."""
