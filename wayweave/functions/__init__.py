"""Column expressions over tags, points and lines."""
