"""riverbed: clickstream analytics, enrichment and change-capture ETL on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators that serve batch
and streaming input alike, plus thin per-partition writers for external stores.

Layout
------
``sources``    table, file, topic, database and key-value readers
``functions``  column expressions (parsing, splitting, hashing, time)
``operators``  relational building blocks (parsing, windows, joins, ...)
``plans``      end-to-end queries over a folder of tables
``streaming``  Structured Streaming forms of the jobs
``sinks``      mutation transforms and per-partition writers
"""

__version__ = "0.1.0"
