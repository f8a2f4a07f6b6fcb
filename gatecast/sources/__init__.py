"""Readers and writers for input tables, CSV batches, output folders and tables that support upserts."""
