"""Scalar expressions for CSV fields, JSON documents and wall-clock times.

Every function takes and returns Spark SQL strings that use only built-in functions. Unlike a
``Column``, a SQL string can be stored in the catalog, so the same definition works in ``selectExpr``,
views and external table columns.
"""
