"""Loading raw workbook uploads: pick the pending ones, decode each once, run
the batch and append one ledger row per upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from gridload import schemas
from gridload.functions.text import utc_date
from gridload.plans.batch import Batch
from gridload.sources.tables import Store, Warehouse
from gridload.sources.uploads import scan_pending_uploads
from gridload.sources.xlsx import decode_workbook_cells

MONITOR = StructType([
    StructField("upload_date", DateType(), True),
    StructField("reason", StringType(), True),
    StructField("n_rejects", LongType(), True),
    StructField("n_uploads", LongType(), True),
])


def ledger_so_far(store: Store, exclude: str | None = None) -> DataFrame:
    """The starting ledger plus every committed batch's ledger rows."""
    return store.read("upload_ledger", schemas.LEDGER, exclude=exclude)


def ingest_uploads(spark: SparkSession, uploads: DataFrame, warehouse: Warehouse, store: Store,
                   batch_id: str) -> DataFrame:
    """Process the uploads not yet in the ledger as one batch.

    Pending uploads are decoded once and their cells written to the store
    (the later steps read that table, so no workbook is decoded twice); then
    the five targets, rejects, sheet status and ledger are written, the ledger
    last. Running the same batch id again after a stop replaces its partial
    output; a batch already committed is not run again. Returns the batch's
    ledger rows."""
    if not store.is_committed(batch_id):
        pending = scan_pending_uploads(uploads, ledger_so_far(store, exclude=batch_id))
        store.write(decode_workbook_cells(pending), "report_cells", batch_id)
        cells = store.batch_rows("report_cells", batch_id, schemas.CELLS)
        batch = Batch(spark, warehouse, cells=cells, store=store, batch_id=batch_id)
        batch.run(after_tables=lambda: store.write(
            reject_monitor_counts(store, batch_id), "reject_monitor", batch_id))
    return store.batch_rows("upload_ledger", batch_id, schemas.LEDGER).select(
        *[f.name for f in schemas.LEDGER.fields])


def reject_monitor_counts(store: Store, batch_id: str) -> DataFrame:
    """Rejects of one batch per upload day (UTC) and reason. Each upload is in
    exactly one batch, so these counts add up across batches."""
    rejects = store.batch_rows("rejects", batch_id, schemas.REJECTS)
    return (rejects.groupBy(utc_date("modified").alias("upload_date"), "reason")
            .agg(F.count(F.lit(1)).alias("n_rejects"),
                 F.count_distinct(F.struct("file", "modified")).alias("n_uploads")))


def reject_monitor(store: Store) -> DataFrame:
    """Reject counts per upload day and reason over all committed batches."""
    return (store.committed_rows("reject_monitor", MONITOR)
            .groupBy("upload_date", "reason")
            .agg(F.sum("n_rejects").cast("bigint").alias("n_rejects"),
                 F.sum("n_uploads").cast("bigint").alias("n_uploads")))
