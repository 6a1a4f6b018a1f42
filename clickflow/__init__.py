"""Clickstream analytics on Spark.

Turns raw, day-partitioned JSON app events into analysis-ready tables: flat event and
detail extracts, daily active devices per country, map-ready density grids and
data-quality reports, written as partitioned Parquet or CSV so that any day can be
reloaded without duplicates.  Everything is expressed with DataFrame and Spark SQL
operations, so Catalyst plans it and it scales with the cluster.
"""

from clickflow.schemas import KEYS

__all__ = ["KEYS"]
