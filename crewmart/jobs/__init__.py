"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

``data_dir`` contains the source tables as ``NAME.parquet``. Jobs that persist data also accept
``warehouse_dir``, which defaults to a new temporary warehouse. Jobs that read staged files use the
``stage_dir`` directory if given, or the ``staged_file`` table otherwise.
"""

# An optional directory path.
Dir = str | None
