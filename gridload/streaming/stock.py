"""Every facility's latest stock of each drug, kept up to date while workbooks arrive.

Each micro-batch writes the latest record per facility and drug among its own
uploads, as one store batch named after its epoch. The current stock is the latest
of these, so neither the order of arrival, nor the micro-batches, nor a restart
changes it. Every MERGE_EVERY epochs the rows so far become one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from gridload import schemas
from gridload.functions.text import month_number
from gridload.layouts import DEFAULT_LAYOUTS
from gridload.operators import resolve
from gridload.plans import loads
from gridload.sources.tables import Store, Warehouse, part_of
from gridload.sources.xlsx import decode_workbook_cells
from gridload.streaming.ingest import epoch_batch_id

MERGE_EVERY = 20
KEY = ["mflcode", "drug_id"]
STATE = StructType([StructField(n, t) for n, t in (
    ("mflcode", StringType()), ("drug_id", LongType()), ("period_year", IntegerType()), ("month", IntegerType()),
    ("modified", TimestampType()), ("file", StringType()), ("row", IntegerType()), ("col", IntegerType()),
    ("period_month", StringType()), ("soh", IntegerType()))])


def latest(records: DataFrame) -> DataFrame:
    """The record of the latest month per facility and drug; in it, the one uploaded
    last, then the last by file, row and column."""
    rest = [c for c in STATE.names if c not in KEY]
    return records.groupBy(*KEY).agg(F.max(F.struct(*rest)).alias("last")).select(*KEY, "last.*")


def stock_records(spark: SparkSession, warehouse: Warehouse, cells: DataFrame) -> DataFrame:
    """Usable stock records of a cell table. Facilities needn't be registered."""
    layouts = tuple(lay for lay in DEFAULT_LAYOUTS if lay.name == "stock")
    drugs = resolve.drug_list(*(warehouse.table(t) for t in ("drugs", "generics", "formulations")))
    nobody = loads.facility_counts(spark.createDataFrame([], schemas.FACILITIES))
    lookups = loads.Lookups(nobody, loads.regimen_counts(spark.createDataFrame([], schemas.REGIMENS)), loads.drug_counts(drugs))
    records = loads.resolve_drug_records(loads.prepare(cells, layouts), "stock", lookups)
    return (records.where(F.col("reason").isNull() & F.col("drug_id").isNotNull() & (F.col("facility_code") != ""))
            .withColumns({"mflcode": F.upper("facility_code"), "month": month_number("period_month"), "soh": F.col("total")})
            .where("month is not null").select(*STATE.names))


def current_stock(store: Store) -> DataFrame:
    """The stock after all epochs completed so far."""
    return latest(store.committed_rows("current_stock", STATE)).select(*KEY, "period_year", "period_month", "soh", "modified")


def run_stock_stream(spark: SparkSession, uploads: DataFrame, warehouse: Warehouse, store: Store, checkpoint: str) -> None:
    """Process every upload available now. Run again with the same store and
    checkpoint folder, it goes on where it stopped."""

    def process(batch: DataFrame, epoch: int) -> None:
        name = epoch_batch_id(epoch)
        if store.is_committed(name):
            return
        store.write(decode_workbook_cells(batch), "report_cells", name)
        state = latest(stock_records(spark, warehouse, store.batch_rows("report_cells", name, schemas.CELLS)))
        if epoch % MERGE_EVERY == MERGE_EVERY - 1:
            before = store.visible("current_stock", STATE, exclude=name)
            state = latest(state.unionByName(before.drop("batch_id")))
            store.take_back(before.select(F.lit("current_stock").alias("table"), F.col("batch_id").alias("of_batch"), part_of(STATE).alias("part")).distinct(), name)
        store.write(state, "current_stock", name)
        store.commit(name)

    query = uploads.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
