"""Spatio-temporal taxi demand analytics on Spark.

The package cleans and profiles trip records, places pickups in zone
polygons, counts demand per grid cell, hour and zone, fits per-period
dispatch zones, measures how far those zones drift and how much shorter
the dispatch distance gets with period-specific zones, ranks
origin-destination hubs with PageRank and fits demand regressions.

Layout:

* ``functions`` - column expressions (haversine, grid cells, periods,
  polygon geometry).
* ``sources`` - declared table schemas, typed feed loading and sinks.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans`` - end-to-end jobs that read the raw tables from a folder.
* ``streaming`` - incremental versions of the demand counts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
