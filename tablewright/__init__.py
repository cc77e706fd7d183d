"""Build and maintain analytics tables with Spark.

tablewright turns Spark SQL queries and DataFrames into tables and views,
appends to and rebuilds them without losing data, changes column types, loads
data incrementally, keeps row history, runs data tests, stores documentation
beside the data and reports catalogs as DataFrames.

Modules:

- ``sources``    reading stored tables, declared sources and CSV line files
- ``functions``  column expressions shared by the jobs (version order, parsing)
- ``operators``  table building blocks: create, append, stage, swap, rename,
                 drop, retype, docs, data tests, incremental loads, snapshots
- ``plans``      ready-made jobs over the ledger warehouse tables
- ``streaming``  Structured Streaming versions of the loads
"""

__version__ = "0.1.0"
