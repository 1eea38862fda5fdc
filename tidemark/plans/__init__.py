"""Query entry points: each takes ``(spark, tables_dir)``, reads the Parquet
tables it needs from that folder and returns the result DataFrame."""
