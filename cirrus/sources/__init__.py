"""Readers for the stored tables and parsers for landed responses and records."""
