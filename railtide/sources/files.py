"""File utilities for Hadoop-compatible file systems (local, HDFS, object stores) and shared CSV options."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}
# With a nullValue that never occurs in the data, an empty field is read as null and a quoted "" as an empty string.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0"},
}


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a regular file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_glob_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(path) or ()
    )


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sorted order, or None if nothing matches."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by someone else in the meantime")


def read_working_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read CSV and log files into one row per file: relative ``path``, ``modified_at``, ``content``.

    Spark's scan skips zero-byte files, but an empty log still represents a run. These files are added back from
    ``inputFiles()`` with a null ``modified_at``.
    """
    file_system, path = _resolve_hadoop_path(spark, folder)
    prefix = file_system.makeQualified(path).toUri().getPath().rstrip("/") + "/"

    def to_relative_path(uri_column: str) -> Column:
        decoded_path = F.url_decode(
            F.replace(F.parse_url(uri_column, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
        )
        return F.substr(decoded_path, F.lit(len(prefix) + 1)).alias("path")

    scan = spark.read.load(
        folder, "binaryFile", recursiveFileLookup="true", pathGlobFilter="*.{csv,log}"
    )
    text_files = scan.select(
        to_relative_path("_metadata.file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
    all_paths = spark.createDataFrame(scan.inputFiles(), "string").select(
        to_relative_path("value")
    )
    empty_files = all_paths.join(
        text_files.select("path"), "path", "left_anti"
    ).withColumn("content", F.lit(""))
    return text_files.unionByName(empty_files, allowMissingColumns=True)
