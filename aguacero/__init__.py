"""aguacero: weather-feed analytics on Apache Spark.

Raw station observations and municipal forecasts land as text; the jobs in
this package clean them into typed tables, merge them incrementally by key and
serve province-level daily, weekly and forecast summaries, all as DataFrame
plans that Catalyst optimises and Spark distributes.

Layout:

* ``functions`` - column expressions (locale numbers, hours, coordinates,
  province names).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning,
  rollups, forecast reconciliation, merges, extraction, analytics).
* ``sources`` - reading and writing the raw landing area, CSV and JDBC.
* ``plans`` - the jobs users run, composed from operators over a folder of
  tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
