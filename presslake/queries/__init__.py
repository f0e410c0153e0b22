"""All jobs and reports, exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs write to a new working directory under
``spark.checkpoint.dir`` and return the written data. The ``*_sql`` modules contain equivalent DuckDB
reference queries, which the tests compare with the Spark results.
"""
