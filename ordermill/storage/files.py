"""File system helpers that the DataFrame API lacks. They work on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every session."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without a scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
    children = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(children).mkString("\n")
    return [child.rpartition("/")[2] for child in listing.splitlines()]


def count_input_files(source_df: DataFrame) -> int:
    """Count the input files of a file source, including empty files."""
    return len(source_df._jdf.inputFiles())


def list_input_files(source_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, reusing Spark's file listing without copying it out of the JVM."""
    spark = source_df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(
        source_df._jdf.inputFiles()
    ).toSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("uri")


def writer_options(path: str) -> dict[str, str]:
    """Return options that disable Hadoop checksum files for local paths, where they double the file count."""
    raw_fs_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    return raw_fs_options if path.startswith("file:") else {}


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
