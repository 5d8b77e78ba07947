"""Named jobs over a folder of tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` (``<base_dir>/<table>.parquet``) and returns
its result without collecting it.
"""
