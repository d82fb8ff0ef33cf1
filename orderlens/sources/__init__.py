"""Reading the raw extracts and writing results (Parquet, CSV, JDBC)."""
