"""Readers and writers for the input tables, CSV files, document folders and updatable tables."""
