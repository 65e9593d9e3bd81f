"""Reports on training sets and on the stored delay history."""
