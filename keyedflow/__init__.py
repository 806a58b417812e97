"""keyedflow: keyed event streams and the tables derived from them, on Spark.

The package reads raw topic dumps (key and value bytes plus ts, partition and
offset), decodes their payloads, turns changelogs into latest-value tables,
enriches streams through lookup joins, keeps exact running totals and
windowed counts with late-data handling, and keeps results as queryable
tables.  Every operator is a function from DataFrames to DataFrames, so the
same code serves batch replay and Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
