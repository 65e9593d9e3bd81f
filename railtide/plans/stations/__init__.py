"""Jobs that build and validate the station table."""
