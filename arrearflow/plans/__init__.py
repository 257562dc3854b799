"""Predefined pipelines, each a function that takes `(spark, data_dir)` and returns a DataFrame.

A plan runs a job or report against the tables in a data directory. Plans write only to their own
`Workspace` and never modify the data directory, so they can be used to dry-run a job on real data.

Each plan module has a matching `<module>_sql` with an independent reference implementation in
DuckDB SQL. The tests compare the results of the two.
"""
