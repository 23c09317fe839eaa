"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that demonstrate a job that writes data run it in a new directory under
`spark.checkpoint.dir`, so no query depends on state left by another.

Where a query can be expressed in plain SQL, a constant named after it holds the reference SQL in
DuckDB's dialect. It is written for clarity rather than scale, and the tests compare the results.
"""
