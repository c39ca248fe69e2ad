"""streamfold: stream joins, versioned tables and running aggregates on Spark.

The library turns topic logs (one Parquet table or Kafka topic per topic,
with the broker envelope ``msg_id`` / ``ingest_time``) into the results of
event-time joins and change streams:

* ``operators``: as-of join against a versioned table, tumbling-window join,
  cross join, upsert tables, changelogs of running sums, bucketed prefix
  aggregates and distributed percentiles.
* ``sources``: topic reading, message de-duplication, NOT NULL quarantine,
  JSON record decoding, start positions on an offset log.
* ``functions``: column helpers (strict integer text, UTC days and text).
* ``plans``: the jobs, each a function ``(spark, data_dir, ...) -> DataFrame``.
* ``streaming``: the same jobs as restartable Structured Streaming queries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
