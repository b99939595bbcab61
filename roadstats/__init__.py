"""roadstats: Spark jobs for daily counts from networks of measuring stations.

The package cleans and shards raw CSV exports, replays them as a message log,
closes each day once every producer has marked it, ingests the released days in
batch or with Structured Streaming, and maintains per-station statistics,
lookups and chart-ready series. Every job is a DataFrame program; nothing is
collected to the driver except bounded metadata (file headers, partition
counts, calendar days).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
