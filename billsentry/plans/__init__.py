"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries only wire the input tables to the library's operators and jobs. If a query can be expressed
in plain SQL, a DuckDB ``.sql`` file of the same name in the same package is its specification.
"""
