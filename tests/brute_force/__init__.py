"""Row-by-row reference implementations of jobs that SQL cannot express. Each takes the tables as lists of dicts."""
