"""Jobs that evaluate the held-out predictions of earlier training runs."""
