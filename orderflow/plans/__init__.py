"""End-to-end jobs over a folder of shop tables.

Each query function takes ``(spark, tables_dir, ...)`` and returns its result
DataFrame without side effects; the ``run_*`` jobs also write their tables
into a new output folder.
"""
