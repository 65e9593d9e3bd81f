"""Jobs that turn raw departure boards into observations."""
