"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that also write files accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Most queries have an accompanying `.sql` file of the same name: a DuckDB reference
implementation that the tests compare against.
"""
