"""Readers and writers for the input tables, CSV exports, JSON stores and stored results."""
