"""Crash jobs composed from the operators.

Every job function takes ``(spark, data_dir)``: ``data_dir`` is the folder
holding the extracts as ``<name>.parquet``.  Jobs return DataFrames; jobs
that also publish tables write them under the output root (see
``roadtoll.session.output_root``).
"""
