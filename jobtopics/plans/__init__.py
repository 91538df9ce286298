"""End-to-end jobs: each is a function of (spark, base_dir) returning a DataFrame.

``base_dir`` is a folder holding one Parquet table per name (``job_positions.parquet``,
``firm_links.parquet``, ...).  Jobs that must store a table write it under the
session's checkpoint folder (``spark.checkpoint.dir``) and return the stored copy.
"""
