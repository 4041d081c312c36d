"""Job entry points: one function per report or pipeline, each taking
``(spark, data_dir)`` where ``data_dir`` holds the tables as ``<name>.parquet``."""
