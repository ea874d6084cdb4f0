"""Prebuilt jobs. Each takes a Spark session and the input table directory, and returns a DataFrame.

Jobs that write output accept an `output_dir`, which defaults to a new directory under spark.checkpoint.dir.
Each NAME_sql module is an independent DuckDB SQL reference implementation of module NAME; the tests compare the two.
"""
