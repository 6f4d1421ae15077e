"""waitline: queue wait-time analytics on Apache Spark.

The library turns landed JSON snapshots of live ride waits, forecasts and
weather into typed raw tables, enriches them, rolls them up into marts and
answers dashboard, quality and analysis questions over them. Every function
builds a DataFrame plan; the storage-facing jobs live in ``waitline.plans``
and ``waitline.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
