"""pedalcast: bike-share ride analytics and demand forecasting on Apache Spark.

The package turns raw delivered ride files into clean rides and an hourly
origin-destination fact table, reports on data quality, answers demand
questions (peak hours, rider behaviour, busiest stations and routes, station
imbalance, bike-type mix) and trains tree-ensemble models that predict hourly
demand per station.

Layout:

* ``functions``  column-expression builders (parsing, trimming, hashing, rounding)
* ``sources``    readers and writers (Parquet tables, CSV delivery files)
* ``operators``  DataFrame -> DataFrame transformations, one concern per module
* ``plans``      whole jobs that read a table folder, run operators and write outputs
* ``streaming``  Structured Streaming ingestion of delivered ride files

Every operator is lazy and built from Spark SQL built-in expressions, so the
Catalyst optimizer prunes columns, pushes filters into Parquet scans and plans
partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"
