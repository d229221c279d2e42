"""Upload listings: workbooks landed in a folder, and which still need
processing according to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload import schemas
from gridload.functions.text import base_name


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw uploads in a landing folder as a binary file listing
    (path, modificationTime, length, content). Spark's binary file source
    skips empty files and names starting with `_` or `.`."""
    return spark.read.format("binaryFile").load(landing_dir)


def stream_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """The same listing as a stream: each new file arrives once."""
    reader = spark.readStream.format("binaryFile").schema(schemas.UPLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def stream_upload_table(spark: SparkSession, tables_dir: str, name: str = "report_uploads",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploads kept as a Parquet table of a binary listing, read as a stream.
    The table is one file or a folder of files."""
    reader = spark.readStream.schema(schemas.UPLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file = f"{name}.parquet"
    if any(f.endswith(f"/{file}") for f in spark.read.schema(schemas.UPLOADS).parquet(f"{tables_dir}/{file}").inputFiles()):
        return reader.option("pathGlobFilter", file).parquet(tables_dir)  # a stream reads folders only
    return reader.parquet(f"{tables_dir}/{file}")


def scan_pending_uploads(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every upload whose base name and time do not appear together in the
    ledger. No filter on name, extension or size: empty and badly named
    uploads are listed too. Names compare exactly."""
    done = ledger.select(F.col("file").alias("__f"), F.col("modified").alias("__m")).distinct()
    files = uploads.withColumn("file", base_name("path"))
    return (files.join(done, (F.col("file") == F.col("__f")) & (F.col("modificationTime") == F.col("__m")),
                       "left_anti")
            .select("path", "file", F.col("modificationTime").alias("modified"), "length", "content"))
