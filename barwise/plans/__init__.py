"""End-to-end jobs over a folder of tables: ingest, training builds, checks and models.

Each job function composes operators into one Spark plan per write. Functions
taking ``(spark, tables_dir)`` read the given tables folder, run the job into a
fresh warehouse in the session's work folder when the job writes, and return
the resulting table as a DataFrame. Their other parameters default to values
derived from the data (for example the newest delivered date), so a run is
reproducible; pass them explicitly in production.
"""
