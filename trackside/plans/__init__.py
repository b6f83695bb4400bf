"""Entry points that run each job and report on a directory of Parquet datasets.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans never write to ``data_dir``:
topics, tables, models and checkpoints go to a new directory under ``spark.checkpoint.dir``.
"""
