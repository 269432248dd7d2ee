"""Built-in jobs that run on a folder of input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data use
a new folder under ``spark.checkpoint.dir`` and never modify their input. Each module has a matching
``*_sql`` module with DuckDB reference queries; the tests compare their results.
"""
