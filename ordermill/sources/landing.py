"""Read files from storage as rows of ``file_path``, ``received_at`` and ``file_bytes``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import SourceError
from ordermill.storage import files


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file or, recursively, all files in a directory.

    ``file_path`` is relative to the directory, or is the base name when reading a single file.
    """
    if not files.exists(spark, path):
        raise SourceError(f"No such file or folder: {path}")
    raw_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    location = F.url_decode(
        F.replace(F.parse_url("uri", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    ).alias("location")
    contents = raw_files.withColumn("uri", F.col("_metadata.file_path")).select(
        location, "modificationTime", "content"
    )
    # The binaryFile reader lists zero-byte files but returns no rows for them, and they must still be reported.
    empty_files = (
        files.list_input_files(raw_files)
        .select(location)
        .join(contents.select("location"), "location", "left_anti")
    )

    relative_path = F.substr(
        "location", F.lit(len(files.absolute_path(spark, path)) + 2)
    )
    return contents.unionByName(empty_files, allowMissingColumns=True).select(
        F.coalesce(
            F.nullif(relative_path, F.lit("")), F.substring_index("location", "/", -1)
        ).alias("file_path"),
        F.coalesce("modificationTime", F.timestamp_seconds(F.lit(0))).alias(
            "received_at"
        ),
        F.coalesce("content", F.lit(b"")).alias("file_bytes"),
    )
