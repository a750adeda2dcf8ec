"""Reading source tables and the Parquet table store."""
