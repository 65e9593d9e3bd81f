"""Jobs that load, collect, merge and validate training data."""
