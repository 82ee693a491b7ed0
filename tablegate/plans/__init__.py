"""Jobs that read the landing tables from a folder and compose the operators.

Each job function takes ``(spark, data_dir)``: ``data_dir`` holds the landing
tables as ``<name>.parquet``.  Jobs that write keep their outputs below the
session's ``spark.checkpoint.dir``.
"""
