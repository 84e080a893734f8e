"""Predefined analyses. Each takes a SparkSession and a warehouse directory and returns a DataFrame.

Plans that publish tables or persist state also take an ``output`` directory and resume from any
state stored there. If it is omitted, they use scratch space that lasts until the application exits.

Each module has a companion ``_sql`` module with unoptimized DuckDB reference queries. The tests
compare the results of the two.
"""
