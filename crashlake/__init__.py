"""crashlake: a PySpark engine that turns a raw accident zone into a checked,
queryable Parquet star schema and answers analytical questions over it."""
