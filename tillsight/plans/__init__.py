"""Runnable jobs: each reads its inputs, composes operators and returns the result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables. Jobs that write
tables or models also take ``out_dir``, which defaults to a session-scoped temporary directory.
"""
