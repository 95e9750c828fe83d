"""Jobs over the tables of a data folder.

Each public function takes ``(spark, data_dir)``, reads the named Parquet
tables ``<data_dir>/<table>.parquet`` and returns the job's result as a
DataFrame; the operators it composes live in :mod:`threadcluster.operators`.
"""
