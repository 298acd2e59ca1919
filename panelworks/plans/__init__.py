"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that also write tables, CSV files or reports accept ``out_dir``. If it is omitted, they write
to a new directory under the session's shared directory.
"""
