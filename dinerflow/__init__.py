"""dinerflow: Spark-native cleaning, ingest and load jobs for restaurant listings and reviews.

The package is organised by role:

* ``functions``  – Column -> Column helpers (text, money, JSON, epoch time).
* ``operators``  – DataFrame -> DataFrame steps (cleaning, contracts, keyed merges,
  graph components, sketches, near-duplicate search, text models).
* ``sources``    – readers for keyed JSON documents, chunk files, landed review
  batches, stored cursors and JDBC tables.
* ``sinks``      – partition-safe Parquet writers, chunk files and warehouse loads.
* ``plans``      – whole jobs and reports over a folder of tables; each takes
  ``(spark, base_dir)`` and returns a DataFrame.
* ``streaming``  – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
