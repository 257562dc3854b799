"""Jobs that write tables: loading, publishing, repairing and exporting."""
