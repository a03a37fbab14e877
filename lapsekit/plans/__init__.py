"""Composed queries and end-to-end jobs over a folder of source tables.

Every query function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; jobs that persist artefacts take an output folder as well.
"""
