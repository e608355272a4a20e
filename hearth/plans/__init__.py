"""The jobs. Each takes ``(spark, source_dir, ...)`` and returns a DataFrame.

``source_dir`` is the folder holding the landed Parquet tables. Jobs that stage
or store tables write under a storage root (argument ``root``, else the
session's checkpoint directory) and return what they wrote, read back.
"""
