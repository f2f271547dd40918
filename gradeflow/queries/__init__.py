"""Predefined queries over a store or a folder of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``, and ``python -m gradeflow query``
runs it by name. The source folder is never modified: queries that write use a temporary store
under ``spark.checkpoint.dir``, initialized from the source tables, so each acts as a dry run of
the job it is named after.
"""
