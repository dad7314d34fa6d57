"""Named jobs runnable on one input folder.

Each function takes ``(spark, folder)`` where the folder holds
``geo_events.parquet``, ``geo_events_late.parquet`` and ``cities.parquet``,
runs one job over the whole of those tables with the documented default
parameters, and returns the resulting DataFrame.  Jobs that store a table
write it into a fresh folder under the session's shared directory and return
what was stored.  DuckDB statements beside some jobs state the same result
independently and are used by the tests.
"""
