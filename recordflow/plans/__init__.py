"""Complete jobs over the record tables.

Each job function takes ``(spark, data_dir)`` - the folder holding ``<table>.parquet``
inputs - plus optional parameters and output paths, runs any writes it is meant to do,
and returns its result as a DataFrame. SQL stating a job's result, where its result can be
stated in SQL, sits beside it as a module constant ending in ``_SQL``.
"""
