"""Jobs that parse plain-text experiment logs into tables."""
