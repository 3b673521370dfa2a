"""Readers and writers for input tables, the data lake, the catalog and file formats."""
