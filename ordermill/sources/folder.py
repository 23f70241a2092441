"""Read shop tables, earlier Bronze loads and landing files from a directory with one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.plans.bronze import Bronze
from ordermill.session import apply_defaults
from ordermill.sources.shop import Shop


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the six ``shop_*`` tables."""
    apply_defaults(spark)
    return Shop(
        *[
            _read_table(spark, data_dir, f"shop_{table.name}", table.columns)
            for table in schemas.SHOP_TABLES
        ]
    )


def read_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    """Read the five ``bronze_*`` tables."""
    apply_defaults(spark)
    return Bronze(
        *[
            _read_table(spark, data_dir, f"bronze_{table.name}", table.bronze_columns)
            for table in schemas.EXTRACTED_TABLES
        ],
        catalog=_read_table(spark, data_dir, "bronze_catalog", schemas.BRONZE_CATALOG),
        loads=_read_table(spark, data_dir, "bronze_loads", schemas.BRONZE_LOADS),
    )


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``landing_files`` table, which has one row per received file with its binary content."""
    apply_defaults(spark)
    return _read_table(spark, data_dir, "landing_files", schemas.LANDING_FILES)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, columns: schemas.Columns
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(columns)).parquet(
        f"{data_dir}/{name}.parquet"
    )
