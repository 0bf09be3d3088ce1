"""Built-in queries. Each takes a SparkSession and a capture directory, and returns a DataFrame.

Queries that write tables use a new lake inside the cluster's shared checkpoint directory.
Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds its DuckDB equivalent.
"""
