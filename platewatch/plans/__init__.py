"""Named queries over a directory of Parquet tables, called as ``query(spark, data_dir)``.

The input directory is never modified. Queries write any output under ``output_dir``, which defaults to a new
subdirectory of ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with reference implementations
in DuckDB SQL, which the tests compare the queries against.
"""
