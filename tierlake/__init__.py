"""tierlake: a layered (Bronze, Silver, Gold) order-analytics lakehouse on stock Spark.

The package ingests raw order feeds into Bronze tables with lineage columns,
refines them into Silver tables, publishes the TPC-H shipping-priority answer
as a Gold table, reconciles it against the raw feeds, and reports on storage,
formats, snapshots and query history. Versioned tables support merge, delete,
column add and rename, time travel and rollback as ordinary DataFrame jobs.

Layout:
    sources/    readers for the raw feeds and lake metadata, and the versioned
                table convention the layers are written with
    functions/  column expressions (exact money, timings, text rules)
    operators/  reusable DataFrame operators (set/bag difference, top-k,
                dedupe, validation, lineage, merge, change-feed apply)
    plans/      the jobs a user runs, each returning a DataFrame
    streaming/  Structured Streaming jobs for the incremental feeds
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
