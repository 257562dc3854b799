"""Sinks for writing to catalog tables and pipe-delimited files."""
