"""Data sources: landing folders, delimited files and stored tables."""
