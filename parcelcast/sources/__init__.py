"""Readers and writers for input tables, export files, published outputs and saved state."""
