"""Readers and writers: input tables, catalog CSV, vector JSON lines, ratings and published results."""
