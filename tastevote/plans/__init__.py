"""Job entry points. Each takes a SparkSession and data paths, and returns its result as a DataFrame.

`data_dir` is a directory containing the tables defined in `sources.tables`. Jobs that write output publish it to
`output_dir` (see `sources.store`), or to a new directory under `spark.checkpoint.dir` if none is given.
"""
