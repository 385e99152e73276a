"""Pure-Python reference implementations of the jobs, small enough to verify by inspection, and synthetic test data."""
