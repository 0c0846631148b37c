"""rowtide: change data capture on Spark.

Land streams of row-level database changes in append-only tables, parse their JSON envelopes
into typed columns, derive changes from table snapshots, apply inserts, updates and deletes in
bulk, and answer current-state, point-in-time and full-history questions for any keyed table.
Everything is expressed with Spark's DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]
