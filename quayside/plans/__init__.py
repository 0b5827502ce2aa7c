"""Named batch jobs over stored tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (one Parquet dataset per table) and
returns a lazy result, so Catalyst plans the whole job at once.
"""
