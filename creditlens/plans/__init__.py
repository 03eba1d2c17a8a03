"""Jobs: each reads the input tables from a data folder and returns a DataFrame.

A job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet table
per input (``application_train.parquet`` and so on).  Jobs that write tables
or models put them under the session's shared work folder.
"""
