"""wareloom: dimensional warehouses, data-quality loads and document/graph
transforms written as plain PySpark DataFrame jobs.

Sub-packages:

* ``sources``   -- readers and writers (CSV, JSON documents, Parquet layers,
  landing folders for replayed streams).
* ``functions`` -- column expressions (calendar parts, exact rounding,
  ``H:mm`` times).
* ``operators`` -- reusable table operators (constraint checks, idempotent
  inserts, surrogate keys, SCD2 merge, document edits, graph patterns).
* ``plans``     -- the jobs built from them: shop load, warehouse refresh,
  reports, the gym visit pipeline, booking documents and the photo graph.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
