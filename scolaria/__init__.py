"""scolaria: turn noisy student spreadsheets into a dimensional warehouse on Spark.

Subpackages: ``functions`` (column functions), ``operators`` (DataFrame
operators), ``sources`` (readers and writers), ``plans`` (whole jobs and
reports) and ``streaming`` (incremental and streaming jobs).
"""
