"""roadlens: incident analytics on Spark.

Reads wide annual incident returns, event-level incident reports and vehicle
registrations, reshapes them into tidy facts, and answers the usual questions of
traffic-incident analysis (peak slots, seasonality, hotspots, anomalies, activity
levels, forecasts, BI marts) as DataFrame operators that scale with the cluster.

Layout:
  sources/    explicit-schema readers of the input tables and delimited files
  functions/  column expressions shared by every operator (rounding, shares, labels)
  operators/  DataFrame -> DataFrame analytics
  plans/      named queries: (spark, root) -> DataFrame, composed from the above
  streaming/  Structured Streaming ingest and incremental counts
"""

__version__ = "0.1.0"
