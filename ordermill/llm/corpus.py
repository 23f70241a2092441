"""Read the corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import apply_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
