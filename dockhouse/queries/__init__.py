"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

``inputs`` describes those tables. A query that needs its own stages or tables creates them in a new database
in the cluster's shared directory. They are not cleaned up, because the result is evaluated lazily.
"""
