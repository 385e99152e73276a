"""Readers and writers: input tables, map files, exports and stored results."""
