"""briskload: incremental ingest, validation and upsert of keyed article records on Spark.

The library turns a change feed or an archive of raw lookup responses into a clean daily batch,
checks it against declarative column rules and merges it into a current-state table, one day at
a time, as a single-job backfill or through Structured Streaming. Every step is a DataFrame
transformation, so Catalyst plans the work and Spark partitions it.
"""

__version__ = "0.1.0"
