"""coinlake: a Spark-native lakehouse for crypto market feeds.

Layers, each a set of DataFrame functions:

* ``sources``   – bronze tables, landing files, load bookmarks, insert-only merges.
* ``functions`` – column expressions: tolerant text-to-number parsing, derived measures.
* ``operators`` – quality rules, deduplication, per-asset windows, joins, sketches, graphs.
* ``plans``     – the silver, gold and KPI tables, reports and end-to-end refresh jobs.
* ``streaming`` – Structured Streaming ingestion and continuously maintained tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
