"""Predefined queries and jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that publish tables also take an `output_dir`, which defaults to a new subdirectory of the shared
checkpoint directory. Most modules have a companion `*_sql` module that produces the same results in plain SQL.
"""
