"""tillcast: retail sales analytics and daily revenue forecasting on Spark.

The package is a set of DataFrame -> DataFrame functions plus a few batch
and streaming jobs built from them:

* ``sources``    readers and writers (CSV, Parquet, JSON Lines logs, request bodies)
* ``functions``  column expressions shared by many operators
* ``operators``  cleaning, data quality, sales reports, daily series and features
* ``models``     forecasters, selection, metrics, saved models and run records
* ``monitoring`` drift checks and forecast-log monitoring
* ``plans``      end-to-end batch jobs and the table-level query catalogue
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
