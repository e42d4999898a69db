"""Spark jobs for the study.

Each job takes a SparkSession and a directory of input tables, and returns its main result. Jobs that write files
also take an output directory, which defaults to a new directory under ``spark.checkpoint.dir``. For jobs that can
be expressed in SQL, ``sql/`` holds the equivalent DuckDB query, and the tests compare the two results.
"""
