"""Predefined queries. Each takes a SparkSession and the directory holding a library's tables.

Queries that write data also take an output directory, which defaults to a new one under
`spark.checkpoint.dir`. Where a query can be expressed in SQL, `sql/<name>.sql` holds the DuckDB
equivalent.
"""
