"""tidemark: change-log metrics, event-time joins, windows with late-data
accounting, running aggregates, stateful alerts and document jobs on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters into the scan, prune columns and plan
the shuffles. Query entry points that read a folder of Parquet tables live in
:mod:`tidemark.plans`.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "sinks", "streaming"]
