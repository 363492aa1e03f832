"""Runnable Spark jobs.

Each job takes a SparkSession and the directory of input tables, and returns its result. Jobs that also
write output take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
