"""Jobs: each function takes a Spark session and the folder holding the input
tables (`<tables_dir>/<name>.parquet`) and returns a DataFrame.

Jobs that load data write to a fresh table store in the cluster's shared
work folder (`spark.checkpoint.dir`) and return what they wrote, read back.
The starting warehouse tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload import schemas
from gridload.functions.text import PROFILES, clean_text, coerce_measure
from gridload.operators import grid, inference, quality, resolve, unpivot
from gridload.plans import corrections, insights, loads, reports
from gridload.plans.batch import FACT_PARTITIONS, TARGET_TABLES, Batch, appended_summary
from gridload.sources.tables import Store, Warehouse, checkpointed, new_store_root

BATCH = "batch-1"


def _batch(spark: SparkSession, tables_dir: str, name: str | None = None,
           batch_id: str = BATCH) -> Batch:
    wh = Warehouse(spark, tables_dir)
    store = Store(spark, new_store_root(spark, name), seed=wh) if name else None
    return Batch(spark, wh, store=store, batch_id=batch_id if name else None)


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(spark, tables_dir).cells()


# ------------------------------------------------------------ cell table

def parse_file_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.parse_file_period(_cells(spark, tables_dir))


def bad_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bad_file_names(_cells(spark, tables_dir))


def route_target_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.route_target_sheets(_cells(spark, tables_dir))


def data_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.data_region(_cells(spark, tables_dir))


def project_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.project_record_fields(grid.sheet_rows(_cells(spark, tables_dir)))


def filter_marked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.filter_marked_rows(grid.sheet_rows(_cells(spark, tables_dir)))


def header_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (grid.header_axis(_cells(spark, tables_dir))
            .select("file", "modified", "sheet", "col", "label", "pack_size"))


def _prep(spark: SparkSession, tables_dir: str) -> loads.Prepared:
    return loads.prepare(_cells(spark, tables_dir))


def unpivot_patient_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _prep(spark, tables_dir).sheets("patients")
    return unpivot.unpivot_patient_matrix(s.marked, s.axis, s.values).drop("sheet")


def unpivot_drug_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _prep(spark, tables_dir).sheets("consumption", "stock")
    return unpivot.unpivot_drug_matrix(s.marked, s.axis, s.values)


def unpivot_stock_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _prep(spark, tables_dir).sheets("national")
    return unpivot.unpivot_stock_blocks(s.marked, s.axis, s.values).drop("sheet")


def clean_text_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = (_cells(spark, tables_dir).where((F.col("kind") == "string") & F.col("text").isNotNull())
             .select("text").distinct())
    return texts.select("text", *[clean_text("text", p).alias(p) for p in PROFILES])


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocks = unpivot_stock_blocks(spark, tables_dir)
    texts = [unpivot_patient_matrix(spark, tables_dir).select(F.col("value_text").alias("text")),
             unpivot_drug_matrix(spark, tables_dir).select(F.col("value_text").alias("text")),
             blocks.select(F.explode(F.array(*[f"{m}_text" for m in unpivot.BLOCK_MEASURES])).alias("text"))]
    return (grid.union_all(texts).distinct().select("text", coerce_measure("text").alias("conv"))
            .select("text", "conv.value", "conv.ok"))


def validate_cell_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing cell rows, written to a quarantine table. The valid rows alone are
    loaded, as a batch of the same store."""
    wh = Warehouse(spark, tables_dir)
    store = Store(spark, new_store_root(spark, "validate"), seed=wh)
    checked = checkpointed(quality.validate_cells(wh.cells()))
    bad = checked.where(F.col("rule").isNotNull())
    store.write(bad, "cell_quarantine", BATCH)
    Batch(spark, wh, cells=checked.where(F.col("rule").isNull()).drop("rule"), store=store, batch_id=BATCH).run()
    return (store.batch_rows("cell_quarantine", BATCH, bad.schema)
            .select("file", "modified", "sheet", "row", "col", "kind", "text", "rule"))


def infer_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return inference.infer_layouts(b.cells, b.dim("facilities"), b.dim("counties"), b.dim("regimens"), b.drug_list)


def repeated_cell_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_cell_rows(_cells(spark, tables_dir))


def workbook_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.workbook_manifest(_cells(spark, tables_dir))


def sheet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sheet_inventory(_cells(spark, tables_dir))


def report_upload_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.report_upload_delay(_cells(spark, tables_dir))


def missing_monthly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_monthly_reports(_cells(spark, tables_dir))


def resubmitted_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resubmitted_reports(_cells(spark, tables_dir))


def check_sheet_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_sheet_totals(_cells(spark, tables_dir))


def dimension_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    names = ["subcounties", "counties", "facilities", "drugs", "generics", "formulations",
             "consumption_facts", "patient_facts", "regimens"]
    return quality.dimension_orphans({n: wh.table(n) for n in names})


# ------------------------------------------------------------ dimensions

def _dims(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, tables_dir)


def drug_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _dims(spark, tables_dir)
    return resolve.drug_list(wh.table("drugs"), wh.table("generics"), wh.table("formulations"))


def drug_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _dims(spark, tables_dir)
    return resolve.drug_labels(wh.table("drugs"), wh.table("generics"), wh.table("formulations"))


def first_subcounty_per_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _dims(spark, tables_dir)
    return resolve.first_subcounty(wh.table("counties"), wh.table("subcounties"))


def ambiguous_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _dims(spark, tables_dir)
    dl = resolve.drug_list(wh.table("drugs"), wh.table("generics"), wh.table("formulations"))
    specs = [
        ("facility", wh.table("facilities"), F.upper("mflcode"), None),
        ("regimen", wh.table("regimens"), F.upper("code"), None),
        ("county", wh.table("counties"), F.lower("name"), None),
        ("drug", dl, F.upper("name"), F.upper("pack_size")),
    ]
    parts = []
    for name, dim, key, pack in specs:
        keys = {"key_text": key}
        if pack is not None:
            keys["pack_size"] = pack
        c = resolve.key_counts(dim, keys)
        if pack is None:
            c = c.withColumn("pack_size", F.lit(None).cast("string"))
        parts.append(c.where(F.col("n_ids") > 1)
                     .select(F.lit(name).alias("dimension"), "key_text", "pack_size", "n_ids", "min_id"))
    return grid.union_all(parts)


def resolve_facility_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prep(spark, tables_dir)
    wh = _dims(spark, tables_dir)
    codes = (p.sheets("patients", "consumption", "stock").marked
             .select(clean_text("code", "code").alias("code"))
             .where(F.col("code").isNotNull() & (F.col("code") != "")).distinct())
    out = resolve.lookup(codes, loads.facility_counts(wh.table("facilities")),
                         {"key": F.upper(F.col("code"))}, "facility_id")
    return out.select("code", F.col("facility_id_matches").cast("bigint").alias("matches"), "facility_id")


def _drug_pairs(b: Batch) -> DataFrame:
    s = b.prep.sheets("national")
    blocks = unpivot.unpivot_stock_blocks(s.marked, s.axis, s.values)
    return insights.sheet_drug_pairs(b.prep.sheets("consumption", "stock").axis, blocks)


def resolve_drug_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return insights.resolve_drug_labels(_drug_pairs(b), loads.drug_counts(b.drug_list))


def unmatched_drug_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    pairs = _drug_pairs(b)
    return insights.unmatched_drug_labels(pairs, insights.resolve_drug_labels(pairs, loads.drug_counts(b.drug_list)))


def suggest_drug_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    pairs = _drug_pairs(b)
    unmatched = insights.unmatched_drug_labels(pairs, insights.resolve_drug_labels(
        pairs, loads.drug_counts(b.drug_list)))
    return insights.suggest_drug_matches(unmatched, b.drug_list)


def unmatched_regimen_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prep(spark, tables_dir)
    return insights.unmatched_regimen_codes(p.sheets("patients").axis, _dims(spark, tables_dir).table("regimens"))


def _fact_sheet_records(b: Batch) -> DataFrame:
    pat = loads.patient_records(b.prep).select("file", "modified", "facility_code")
    drugs = (loads.drug_records(b.prep, "consumption").unionByName(loads.drug_records(b.prep, "stock"))
             .select("file", "modified", "facility_code"))
    return pat.unionByName(drugs)


def unmatched_facility_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return insights.unmatched_facility_codes(_fact_sheet_records(b), b.facilities_after)


def approx_top_unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return insights.top_codes(insights.unmatched_facility_codes(_fact_sheet_records(b), b.facilities_after))


def facility_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    rejected = b.facility_load.rejects.select("file", "modified", "row")
    rows = loads.facility_rows(b.prep).join(rejected, ["file", "modified", "row"], "left_anti")
    return insights.facility_name_drift(rows, b.facilities_before)


def facility_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    links = insights.facility_links(b.facilities_before, loads.facility_rows(b.prep))
    return insights.facility_alias_groups(links)


# ------------------------------------------------------------ loads

def _load_job(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Register the batch's facilities, then append one target and its rejects."""
    b = _batch(spark, tables_dir, f"load-{target}")
    st = b.store
    st.write(b.facility_load.rows, TARGET_TABLES["facility"], BATCH)
    rejects = b.facility_load.rejects
    if target != "facility":
        b.write_target(target)
        rejects = b.load(target).rejects
    st.write(rejects, "rejects", BATCH)
    st.commit(BATCH)
    return b.written(target).select(*[f.name for f in schemas.TARGET_SCHEMAS[target].fields])


def load_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "facility")


def load_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "patient")


def load_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "consumption")


def load_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "stock")


def load_national_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_job(spark, tables_dir, "national")


def assign_facility_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return b.facility_load.records.select("mflcode", "arrival", "id")


def _consumption_records(b: Batch) -> DataFrame:
    return b.fact_records("consumption").where(F.col("reason").isNull())


POSITIONED = ["file", "modified", "row", "col", "period_year", "period_month", "facility_id",
              "drug_id", "total"]


def absent_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    recs = _consumption_records(b).select(*POSITIONED)
    return resolve.absent_rows(recs, b.existing("consumption_facts"), loads.DRUG_KEYS)


def first_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    recs = _consumption_records(b).select(*POSITIONED)
    return resolve.first_write_wins(recs, loads.DRUG_KEYS, loads.ORDER)


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return insights.ignored_corrections(_consumption_records(b))


def apply_corrections_latest_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch's consumption records, the latest upload winning, and
    write the merged table as the consumption table's next version."""
    b = _batch(spark, tables_dir, "latest-wins")
    merged = insights.apply_latest_wins(b.existing("consumption_facts"), _consumption_records(b))
    b.store.write(merged, "consumption_merged", BATCH, FACT_PARTITIONS)
    b.store.commit(BATCH)
    return (b.store.batch_rows("consumption_merged", BATCH, schemas.CONSUMPTION)
            .select("total", "period_year", "period_month", "facility_id", "drug_id"))


def audit_sample_records(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 7) -> DataFrame:
    """Up to k appended consumption records per upload, uniformly drawn.

    Each record gets a pseudo-random rank from a hash of (seed, position), so
    the draw repeats for a seed whatever the partitioning. The per-upload
    limit is applied before the shuffle (WindowGroupLimit), so a huge upload
    sends only k rows per task."""
    from pyspark.sql.window import Window
    b = _batch(spark, tables_dir)
    appended = resolve.absent_rows(
        resolve.first_write_wins(_consumption_records(b).select(*POSITIONED), loads.DRUG_KEYS, loads.ORDER),
        b.existing("consumption_facts"), loads.DRUG_KEYS)
    key = F.xxhash64(F.lit(seed), "file", "modified", "row", "col")
    w = Window.partitionBy("file", "modified").orderBy(key, "row", "col")
    return (appended.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k)
            .select("file", "modified", "row", "col", "total", "period_year", "period_month",
                    "facility_id", "drug_id"))


# ------------------------------------------------------------ batch runs

def ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir, "ingest")
    b.run()
    return appended_summary(b, {t: b.written(t) for t in TARGET_TABLES})


def ingest_lax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch, taking what it can from bad figures and over-long texts."""
    b = _batch(spark, tables_dir, "lax")
    b = Batch(spark, b.wh, store=b.store, batch_id=BATCH, rules=loads.Rules(convert_values=True))
    b.run()
    return appended_summary(b, {t: b.written(t) for t in TARGET_TABLES})


def replace_superseded_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole batch, then replace what superseded uploads left in the facts."""
    b = _batch(spark, tables_dir, "replace")
    b.run()
    corrections.replace_superseded(spark, b.wh, b.cells, b.store, "replacement")
    rows = {t: b.store.committed_rows(TARGET_TABLES[t], schemas.TARGET_SCHEMAS[t]) for t in TARGET_TABLES}
    return appended_summary(b, rows).where(F.col("target") != "facility")


def retry_unmatched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the facts of known facilities, register the new ones, and retry the rest."""
    facts = tuple(loads.FACTS)
    b = _batch(spark, tables_dir, "retry")
    Batch(spark, b.wh, store=b.store, batch_id=BATCH, targets=facts, rules=loads.Rules(reject_unmatched=True)).run()
    register = Batch(spark, b.wh, store=b.store, batch_id="registration")
    register.write_target("facility")
    b.store.commit("registration")
    corrections.retry_unmatched(spark, b.wh, b.store, "retry")
    left = b.store.batch_rows("rejects", "retry", schemas.REJECTS).where(F.col("reason") == "unmatched_key")
    counts = [b.written(t).select(F.lit(t).alias("target"), F.lit(1).alias("first"), F.lit(0).alias("again"), F.lit(0).alias("left")) for t in facts]
    counts += [b.store.batch_rows(TARGET_TABLES[t], "retry", schemas.TARGET_SCHEMAS[t]).select(F.lit(t), F.lit(0), F.lit(1), F.lit(0)) for t in facts]
    counts += [left.select("target", F.lit(0), F.lit(0), F.lit(1)), spark.createDataFrame([(t, 0, 0, 0) for t in facts], "t string, a int, b int, c int")]
    every = counts[0]
    for c in counts[1:]:
        every = every.union(c)
    return every.groupBy("target").agg(F.sum("first").alias("n_first"), F.sum("again").alias("n_retried"), F.sum("left").alias("n_left"))


def replay_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch twice; count what the second run appends per target."""
    first = _batch(spark, tables_dir, "replay")
    first.run()
    second = Batch(spark, first.wh, store=first.store, batch_id="batch-2")
    second.run()
    counts = [second.written(t).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t).alias("target"), "n_rows")
              for t in TARGET_TABLES]
    return grid.union_all(counts)


class _Stopped(RuntimeError):
    pass


def ingest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a batch part way (after the fact tables, with a half-written
    stock table left behind), then resume it with the same batch id. The
    resumed run replaces every partial output of the batch."""
    b = _batch(spark, tables_dir, "resume")

    def stop(name: str) -> None:
        if name == "stock":
            half = b.load("stock").rows.unionByName(b.load("stock").rows)
            b.store.write(half, TARGET_TABLES["stock"], BATCH, FACT_PARTITIONS)
            raise _Stopped("stopped while writing the stock table")

    try:
        b.run(stop=stop)
    except _Stopped:
        pass
    again = Batch(spark, b.wh, store=b.store, batch_id=BATCH)
    again.resume()
    return appended_summary(again, {t: again.written(t) for t in TARGET_TABLES})


def _full_batch(spark: SparkSession, tables_dir: str, name: str) -> Batch:
    return _batch(spark, tables_dir, name)


def reject_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _full_batch(spark, tables_dir, "rejects")
    b.store.write(b.rejects, "rejects", BATCH)
    b.store.commit(BATCH)
    return b.store.batch_rows("rejects", BATCH, schemas.REJECTS)


def reject_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = _batch(spark, tables_dir).rejects
    return (r.groupBy("target", "reason")
            .agg(F.count(F.lit(1)).alias("n_rejects"),
                 F.count_distinct(F.struct("file", "modified")).alias("n_uploads"),
                 F.count_distinct(F.when(F.col("sheet").isNotNull(),
                                         F.struct("file", "modified", "sheet"))).alias("n_sheets")))


def sheet_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).sheet_status


def file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).file_status


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _full_batch(spark, tables_dir, "route")
    b.store.write(b.ledger, "upload_ledger", BATCH, ("disposition",))
    b.store.commit(BATCH)
    return (b.store.batch_rows("upload_ledger", BATCH, schemas.LEDGER)
            .select(*[f.name for f in schemas.LEDGER.fields]))


def read_target_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, tables_dir)
    parts = []
    for target, (table, keys, _m) in schemas.TARGETS.items():
        df = wh.table(table)
        ids = [k for k in keys if k.endswith("_id")]
        null_key = None
        for k in ids:
            c = F.col(k).isNull()
            null_key = c if null_key is None else null_key | c
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"),
                            (F.count(F.when(null_key, F.lit(1))) if null_key is not None
                             else F.lit(0).cast("bigint")).alias("n_null_keys"))
                     .select(F.lit(target).alias("target"), "n_rows", "n_null_keys"))
    return grid.union_all(parts)


def append_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the batch's new consumption rows (partitioned by period) and
    summarise the whole table read back."""
    b = _batch(spark, tables_dir, "append")
    st = b.store
    st.write(b.facility_load.rows, TARGET_TABLES["facility"], BATCH)
    st.write(b.load("consumption").rows, TARGET_TABLES["consumption"], BATCH, FACT_PARTITIONS)
    st.commit(BATCH)
    table = st.read(TARGET_TABLES["consumption"], schemas.CONSUMPTION)
    null_key = F.col("facility_id").isNull() | F.col("drug_id").isNull()
    return (table.groupBy("period_year", "period_month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("total").cast("bigint").alias("total_sum"),
                 F.count(F.when(null_key, F.lit(1))).alias("n_null_keys")))


# ------------------------------------------------------------ reports

def _consumption_after(b: Batch) -> DataFrame:
    return b.existing("consumption_facts").unionByName(b.load("consumption").rows)


def _patients_after(b: Batch) -> DataFrame:
    return b.existing("patient_facts").unionByName(b.load("patient").rows)


def monthly_consumption_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.monthly_consumption_by_county(_consumption_after(b), b.facilities_after,
                                                 b.dim("subcounties"), b.dim("counties"))


def patients_by_regimen_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.patients_by_regimen_month(_patients_after(b), b.dim("regimens"))


def facility_months_of_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.facility_months_of_stock(b.load("stock").rows, _consumption_after(b))


def stockout_facility_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.stockout_facility_months(b.load("stock").rows, _consumption_after(b))


def national_months_of_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.national_months_of_stock(b.load("national").rows, b.drug_list)


def reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.reporting_completeness(_consumption_after(b), b.facilities_after, b.dim("subcounties"),
                                          b.dim("counties"))


def national_vs_facility_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.national_vs_facility_reconciliation(_consumption_after(b), b.load("national").rows)


def top_consuming_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.top_consuming_facilities(_consumption_after(b))


def consumption_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.consumption_rolling_average(_consumption_after(b))


def patients_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.patients_month_over_month(_patients_after(b))


def consumption_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.consumption_year_over_year(_consumption_after(b))


def regimen_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.regimen_share_by_county(_patients_after(b), b.facilities_after, b.dim("subcounties"),
                                           b.dim("counties"))


def consumption_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.consumption_anomalies(_consumption_after(b))


def approx_reporting_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.approx_reporting_facilities(_consumption_after(b))


def approx_consumption_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.approx_consumption_quantiles(_consumption_after(b))


def consumption_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.consumption_forecast(_consumption_after(b))


def resupply_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.resupply_orders(b.load("stock").rows, _consumption_after(b), b.load("national").rows)


def redistribute_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.redistribute_stock(b.load("stock").rows, _consumption_after(b), b.facilities_after, b.dim("subcounties"))


def trace_stock_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _batch(spark, tables_dir)
    return reports.trace_stock_losses(b.load("national").rows, b.load("stock").rows, _consumption_after(b))


def nowcast_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nowcast_consumption(_consumption_records(_batch(spark, tables_dir)))


def facility_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.facility_history(loads.checked_facility_rows(_prep(spark, tables_dir)).where("reason is null"))


# ------------------------------------------------------------ raw uploads

def scan_pending_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gridload.sources.uploads import scan_pending_uploads as pending
    wh = Warehouse(spark, tables_dir)
    return pending(wh.uploads(), wh.ledger()).select("path", "file", "modified", "length")


def decode_workbook_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gridload.sources.xlsx import decode_workbook_cells as decode
    return decode(Warehouse(spark, tables_dir).uploads())


def decode_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gridload.sources.xlsx_writer import decode_roundtrip as roundtrip
    return roundtrip(Warehouse(spark, tables_dir).uploads())


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gridload.plans.uploads import ingest_uploads as run
    wh = Warehouse(spark, tables_dir)
    store = Store(spark, new_store_root(spark, "uploads"), seed=wh)
    return run(spark, wh.uploads(), wh, store, BATCH)


def _stream_store(spark: SparkSession, tables_dir: str, name: str, root: str | None = None) -> Store:
    from gridload.sources.uploads import stream_upload_table
    from gridload.streaming.ingest import run_ingest_stream
    wh = Warehouse(spark, tables_dir)
    store = Store(spark, root or new_store_root(spark, name), seed=wh)
    stream = stream_upload_table(spark, tables_dir)
    run_ingest_stream(spark, stream, wh, store, f"{store.root}/_stream_checkpoint")
    return store


def ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the upload table through the ingestion and return the ledger
    rows appended over the whole stream. Runs under one root continue where the
    last one stopped; without a root each run is a new one."""
    store = _stream_store(spark, tables_dir, "stream", root)
    return store.committed_rows("upload_ledger", schemas.LEDGER)


def stream_reject_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject counts per upload day and reason, updated per micro-batch."""
    from gridload.plans.uploads import reject_monitor
    return reject_monitor(_stream_store(spark, tables_dir, "monitor"))


def stream_current_stock(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the upload table into the current stock of every facility. Runs under
    one root continue where the last one stopped."""
    from gridload.sources.uploads import stream_upload_table
    from gridload.streaming.stock import current_stock, run_stock_stream
    store = Store(spark, root or new_store_root(spark, "current-stock"))
    run_stock_stream(spark, stream_upload_table(spark, tables_dir), Warehouse(spark, tables_dir), store, f"{store.root}/_stream_checkpoint")
    return current_stock(store)
