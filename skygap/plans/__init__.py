"""Predefined pipelines (plans) that run the library on a directory of Parquet inputs.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. It passes the
input tables and default parameters to the operators and jobs, which implement the logic. Plans that
persist data write to a new warehouse under ``spark.checkpoint.dir`` and return the data read back from it.
``sql/`` contains a reference query for each plan with an exact result, which the tests compare against.
"""
