"""invoicemart: turn raw retail invoice lines into analysis-ready sales tables on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``   – readers with declared schemas for lines, arrivals, lookup and histories
* ``functions`` – column expressions (Unicode trim, title case, surrogate keys, dates, money)
* ``operators`` – cleaning, enrichment, star schema, revenue roll-ups, analytics,
  change histories and data-quality checks
* ``plans``     – multi-step jobs that store results: full mart refresh, incremental
  arrivals, monthly history replay, and the ``jobs`` module of (spark, data_dir) entry points
* ``streaming`` – Structured Streaming jobs over arriving delivery batches
"""

__version__ = "0.1.0"
