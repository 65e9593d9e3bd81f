"""Jobs that analyze city zones and their influence."""
