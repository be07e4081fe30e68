"""Built-in jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Input tables in the data directory are never modified.
"""
