"""cairn: trail recommendation and catalogue analytics on Spark DataFrames.

Every job is a composition of Spark's built-in column functions, joins,
aggregations and windows, so Catalyst can prune columns, push filters to the
Parquet scan and pick the physical strategy.  Package layout:

- ``cairn.functions``: column expressions (GeoJSON decoding, reprojection,
  centroids, great-circle distance, weather keys, timestamp parsing).
- ``cairn.sources``: readers and writers (catalogue tables, GeoJSON feature
  collections, forecast responses, JSON Lines result files).
- ``cairn.operators``: table-to-table building blocks (seed matching,
  profiles, similarity scoring, the ranking funnel, grid lookup, edit merging,
  graph components, hashing).
- ``cairn.plans``: end-to-end jobs over the catalogue tables, each a function
  of ``(spark, root)`` where ``root`` is the folder holding the tables.
- ``cairn.streaming``: Structured Streaming versions of the ingest and
  request-answering jobs.
"""

__version__ = "0.1.0"
