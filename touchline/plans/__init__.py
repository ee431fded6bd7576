"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs write any output to a new directory under ``spark.checkpoint.dir`` and never modify
``data_dir``. To persist a warehouse between runs, use ``touchline.warehouse`` or the CLI.
"""
