"""Incremental ingestion of workbook uploads with Structured Streaming.

Each micro-batch is one store batch named after its epoch. `foreachBatch`
may run an epoch again after a failure; the epoch's batch is then either
already committed (and skipped) or replaced as a whole, so every upload,
target row, reject and ledger row is written exactly once. Progress lives in
the query's checkpoint folder, so a restart resumes where it stopped. The
target tables themselves are the state: uploads already in the ledger are
skipped, and each micro-batch sees the facilities and facts that earlier
ones committed.

A re-upload under a known name with a new time is a new upload. Spark's file
source tracks paths, so a landing folder should receive re-uploads under a
new path (or as new rows of an upload table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridload.plans.uploads import ingest_uploads
from gridload.sources.tables import Store, Warehouse


def epoch_batch_id(epoch_id: int) -> str:
    return f"epoch-{epoch_id:09d}"


def start_ingest_stream(spark: SparkSession, uploads: DataFrame, warehouse: Warehouse, store: Store,
                        checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting a stream of uploads (columns path, modificationTime,
    length, content) into `store`. With `available_now` the query processes
    what is there and stops; otherwise it runs on `processing_time`."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_uploads(spark, batch, warehouse, store, epoch_batch_id(epoch_id))

    writer = uploads.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest_stream(spark: SparkSession, uploads: DataFrame, warehouse: Warehouse, store: Store,
                      checkpoint: str) -> None:
    """Process every upload available now and wait for the query to finish."""
    q = start_ingest_stream(spark, uploads, warehouse, store, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
