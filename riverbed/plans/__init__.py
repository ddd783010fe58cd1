"""End-to-end queries. Each public query function takes ``(spark, root)``, where
``root`` is a folder of Parquet tables, and returns a DataFrame.

The ``*_SQL`` constants beside a query state the same result in DuckDB SQL over
the same tables; the tests compare the two.
"""
