"""Per-date fingerprints of the report, used to verify that reruns are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.commerce import sum_money
from ordermill.functions.text import checksum, row_checksum

_LANE_DIGITS = 16
_LANES = 4


def compute_report_fingerprints(report: DataFrame) -> DataFrame:
    """Return the row count, total revenue and a digest of all report columns for each date.

    Row digests are split into four 64-bit lanes, which are summed separately. Sums are independent of row
    order and partitioning, and avoid sorting or collecting a date's rows in one partition.
    """
    lane_sums = [
        F.sum(
            F.conv(
                F.substring("digest", lane * _LANE_DIGITS + 1, _LANE_DIGITS), 16, 10
            ).cast("decimal(28,0)")
        )
        for lane in range(_LANES)
    ]
    return (
        report.withColumn("digest", row_checksum(report.columns))
        .groupBy("business_date")
        .agg(
            F.count("*").alias("report_rows"),
            sum_money("revenue").alias("revenue"),
            checksum(F.concat_ws(":", *lane_sums)).alias("fingerprint"),
        )
    )


def compare_fingerprints(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` fingerprints with an ``unchanged`` flag. Dates missing from either side count as changed."""
    previous = before.select("business_date", F.col("fingerprint").alias("earlier"))
    joined = after.join(previous, "business_date", "full")
    return joined.withColumn(
        "unchanged", F.col("fingerprint").eqNullSafe(F.col("earlier"))
    ).drop("earlier")
