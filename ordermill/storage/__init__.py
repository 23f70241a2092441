"""Storage for the warehouse layers: plain Parquet directories that any Spark session can read."""
