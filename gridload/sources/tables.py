"""Reading warehouse tables and the append-only table store.

`Warehouse` reads the tables a load starts from (dimensions, existing facts,
the cell table, uploads and ledger) from one directory holding
`<name>.parquet`, always with a declared schema.

`Store` is the sink. Every run writes its rows under its own batch id
(`<root>/<table>/batch_id=<id>/...`) with overwrite, so a retried or resumed
batch replaces its own partial output and never duplicates rows. A batch
counts as committed once its row in `<root>/batches` exists; that row is
written last. Readers of a table see the warehouse's starting rows plus the
rows of committed batches only. A batch may also take back parts of earlier
batches, which readers then no longer see; nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridload import schemas


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach")
    return d.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, read back from a Parquet table in the session's shared
    folder, so that later steps neither compute them again nor depend on the
    executors that made them."""
    path = f"{work_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_store_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables inside the shared work folder."""
    return f"{work_dir(spark)}/gridload/{name}-{uuid.uuid4().hex[:12]}"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows. Spark knows that, and drops joins and unions with them from its plans."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table; a table that was never written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_table(spark, schema)
        raise


class Warehouse:
    """Starting tables of a load, read from `<tables_dir>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path(name), schemas.TABLES[name])

    def cells(self) -> DataFrame:
        return self.table("report_cells")

    def uploads(self) -> DataFrame:
        return self.table("report_uploads")

    def ledger(self) -> DataFrame:
        return self.table("upload_ledger")


def of_years(facts: DataFrame, years: Sequence[int] | None) -> DataFrame:
    return facts if years is None else facts.where(F.col("period_year").isin(*years))


_BATCH = StructField("batch_id", StringType(), True)
_COMMITS = StructType([StructField("batch_id", StringType(), True),
                       StructField("committed_at", schemas.TimestampType(), True)])


_TAKEN_BACK = StructType([StructField(c, StringType(), True) for c in ("table", "of_batch", "part", "batch_id")])


def part_of(schema: StructType) -> Column:
    """The part of a batch that a row belongs to: its period, or its reject reason."""
    if "period_year" in schema.names:
        return F.to_json(F.struct("period_year", "period_month"))
    return F.coalesce("reason", F.lit("")) if "reason" in schema.names else F.lit("")


class Store:
    """Append-only sink with per-batch, idempotent writes (see module doc)."""

    def __init__(self, spark: SparkSession, root: str, seed: Warehouse | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_path(self, table: str, batch_id: str) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def write(self, df: DataFrame, table: str, batch_id: str,
              partition_by: tuple[str, ...] = ()) -> None:
        """Write `df` as this batch's rows of `table`, replacing any earlier attempt.

        Folders are named after copies of the partition columns: a folder name
        can't hold an empty text, so the values themselves stay in the files.
        Rows are brought together by folder first, and large folders split."""
        copies = [f"folder_{c}" for c in partition_by]
        if partition_by:
            df = df.withColumns({f: F.col(c) for f, c in zip(copies, partition_by)}).hint("rebalance", *copies)
        df.write.mode("overwrite").partitionBy(*copies).parquet(self.batch_path(table, batch_id))

    def batch_rows(self, table: str, batch_id: str, schema: StructType) -> DataFrame:
        """The rows one batch wrote to `table` (committed or not)."""
        full = StructType(list(schema.fields) + [_BATCH])
        df = read_parquet_or_empty(self.spark, self.table_path(table), full)
        return df.where(F.col("batch_id") == batch_id).select(*[f.name for f in schema.fields])

    def committed(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, f"{self.root}/batches", _COMMITS)

    def is_committed(self, batch_id: str) -> bool:
        return not self.committed().where(F.col("batch_id") == batch_id).isEmpty()

    def commit(self, batch_id: str) -> None:
        """Mark a batch committed; its rows become visible to later batches."""
        row = self.spark.range(1).select(F.current_timestamp().alias("committed_at"))
        row.write.mode("overwrite").parquet(f"{self.root}/batches/batch_id={batch_id}")

    def take_back(self, parts: DataFrame, batch_id: str) -> None:
        """Withdraw parts of earlier batches once this batch is committed. `parts`
        has a table name, a batch (`of_batch`) and a part as `part_of` names it."""
        parts.select("table", "of_batch", "part").write.mode("overwrite").parquet(f"{self.root}/taken_back/batch_id={batch_id}")

    def visible(self, table: str, schema: StructType, exclude: str | None = None, years: Sequence[int] | None = None) -> DataFrame:
        """What committed batches (but `exclude`) wrote to a table and no committed
        batch took back, with the column batch_id. Batches and parts taken back are few,
        and many rows share one, so they are sent to the rows and no row moves."""
        written = read_parquet_or_empty(self.spark, self.table_path(table), StructType(list(schema.fields) + [_BATCH]))
        done = self.committed().select("batch_id")
        if exclude is not None:  # its files may be replaced while this is read
            written, done = (df.where(F.col("batch_id") != exclude) for df in (written, done))
        if years is not None:
            written = of_years(written, years)
            if "folder_period_year" in written.columns:
                written = written.where(F.col("folder_period_year").cast("int").isin(*years))
        back = read_parquet_or_empty(self.spark, f"{self.root}/taken_back", _TAKEN_BACK)
        back = back.join(done, "batch_id", "left_semi").where(F.col("table") == table).select("of_batch", F.col("part").alias("taken"))
        return (written.select(*[f.name for f in schema.fields], "batch_id").join(F.broadcast(done), "batch_id", "left_semi")
                .join(F.broadcast(back), (F.col("batch_id") == F.col("of_batch")) & (part_of(schema) == F.col("taken")), "left_anti"))

    def committed_rows(self, table: str, schema: StructType) -> DataFrame:
        """The visible rows of a table without its starting rows."""
        return self.visible(table, schema).drop("batch_id")

    def read(self, table: str, schema: StructType, exclude: str | None = None, years: Sequence[int] | None = None) -> DataFrame:
        """Starting rows plus the visible rows of every batch (but `exclude`)."""
        written = self.visible(table, schema, exclude, years).drop("batch_id")
        if self.seed is not None and table in schemas.TABLES:
            return of_years(self.seed.table(table), years).select(*written.columns).unionByName(written)
        return written
