"""Readers and writers: input tables, landed seasons, CSV exports and stored tables."""
