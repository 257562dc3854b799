"""Read-only checks and analyses. Each takes DataFrames and returns a DataFrame."""
