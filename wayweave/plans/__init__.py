"""Batch jobs.

Each job takes a SparkSession and the input table directory and returns a flat report. Jobs that
write tables also take ``output``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``.
"""
