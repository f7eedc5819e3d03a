"""Jobs over a folder of landed tables: each takes ``(spark, tables_dir)``,
reads what it needs and returns the result DataFrame."""
