"""Data-quality insights built on the loads: unmatched names, suggested
matches, ignored corrections, name drift and facility alias groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.text import trim_ws
from gridload.operators.components import connected_components


def unmatched_facility_codes(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Codes on fact sheets that no facility matches ignoring case."""
    codes = facilities.where(F.col("mflcode").isNotNull()).select(F.upper("mflcode").alias("code")).distinct()
    return (records.where(F.col("facility_code").isNotNull())
            .withColumn("code", F.upper("facility_code"))
            .join(codes, "code", "left_anti")
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct(F.struct("file", "modified")).alias("n_uploads"),
                 F.min("modified").alias("first_seen")))


def top_codes(unmatched: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent unmatched codes. Counts come from a partially
    aggregated group-by, so they are exact; the top k is a distributed
    take-ordered, not a sort of everything on one task."""
    return (unmatched.orderBy(F.col("n_records").desc(), F.col("code").asc()).limit(k)
            .select("code", F.col("n_records").alias("approx_records")))


def unmatched_regimen_codes(axis: DataFrame, regimens: DataFrame) -> DataFrame:
    known = regimens.where(F.col("code").isNotNull()).select(F.upper("code").alias("code")).distinct()
    return (axis.where(F.col("layout") == "patients")
            .withColumn("code", F.upper("label"))
            .join(known, "code", "left_anti")
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_columns"),
                 F.count_distinct(F.struct("file", "modified")).alias("n_uploads")))


def sheet_drug_pairs(axis: DataFrame, blocks: DataFrame) -> DataFrame:
    """(file, modified, drug, pack_size, source) for every drug header column of
    consumption and stock sheets and every Stock Status record."""
    cols = (axis.where(F.col("layout").isin("consumption", "stock"))
            .select("file", "modified", F.col("label").alias("drug"), "pack_size",
                    F.lit("column").alias("source")))
    rows = blocks.select("file", "modified", "drug", "pack_size", F.lit("row").alias("source"))
    return cols.unionByName(rows).where(F.col("drug").isNotNull())


def resolve_drug_labels(pairs: DataFrame, drug_counts: DataFrame) -> DataFrame:
    distinct = pairs.select("drug", "pack_size").distinct()
    side = drug_counts.select(F.col("name").alias("__n"), F.col("pack").alias("__p"), "n_ids", "min_id")
    cond = (F.upper("drug") == F.col("__n")) & (F.upper("pack_size") == F.col("__p"))
    return (distinct.join(side, cond, "left")
            .select("drug", "pack_size",
                    F.coalesce("n_ids", F.lit(0)).cast("bigint").alias("matches"),
                    F.when(F.col("n_ids") == 1, F.col("min_id")).alias("drug_id")))


def unmatched_drug_labels(pairs: DataFrame, resolved: DataFrame) -> DataFrame:
    bad = (resolved.where(F.col("matches") == 0)
           .select(F.upper("drug").alias("drug"), F.upper("pack_size").alias("pack_size")).distinct())
    up = pairs.select("file", "modified", F.upper("drug").alias("drug"),
                      F.upper("pack_size").alias("pack_size"), "source")
    return (up.join(bad, [up["drug"] == bad["drug"], up["pack_size"].eqNullSafe(bad["pack_size"])], "left_semi")
            .groupBy("drug", "pack_size")
            .agg(F.count(F.when(F.col("source") == "column", F.lit(1))).alias("n_columns"),
                 F.count(F.when(F.col("source") == "row", F.lit(1))).alias("n_rows"),
                 F.count_distinct(F.struct("file", "modified")).alias("n_uploads")))


def suggest_drug_matches(unmatched: DataFrame, drug_list: DataFrame) -> DataFrame:
    """Closest drug-list entry (edit distance) with the same pack size.

    Candidates are drug-list entries of that pack size: the drug list is a
    small fixed dimension, so each label meets at most its size."""
    cand = drug_list.select(F.col("id").alias("cand_id"), F.col("name").alias("cand_name"),
                            F.upper("pack_size").alias("cand_pack"))
    pairs = unmatched.select("drug", "pack_size")
    scored = (pairs.join(cand, pairs["pack_size"] == cand["cand_pack"], "left")
              .withColumn("distance", F.when(F.col("cand_id").isNotNull(),
                                             F.levenshtein("drug", F.upper("cand_name")))))
    best = (scored.groupBy("drug", "pack_size")
            .agg(F.min(F.struct("distance", "cand_id", "cand_name")).alias("b")))
    has = F.col("b.cand_id").isNotNull()
    return best.select("drug", "pack_size",
                       F.when(has, F.col("b.cand_id")).alias("drug_id"),
                       F.when(has, F.col("b.cand_name")).alias("suggested_name"),
                       F.when(has, F.col("b.distance")).cast("int").alias("distance"))


KEYS = ["period_year", "period_month", "facility_id", "drug_id"]


def _complete(df: DataFrame) -> DataFrame:
    cond = None
    for k in KEYS:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def ignored_corrections(records: DataFrame) -> DataFrame:
    """Later records of a key whose total differs from the kept (first) one."""
    recs = _complete(records)
    kept = (recs.groupBy(*KEYS)
            .agg(F.min(F.struct("file", "modified", "row", "col", "total")).alias("k")))
    return (recs.join(kept, KEYS)
            .where(F.struct("file", "modified", "row", "col")
                   != F.struct("k.file", "k.modified", "k.row", "k.col"))
            .where(~F.col("total").eqNullSafe(F.col("k.total")))
            .select(*KEYS, F.col("k.total").alias("kept_total"), F.col("total").alias("ignored_total"),
                    F.col("k.file").alias("kept_file"), F.col("k.modified").alias("kept_modified"),
                    F.col("file").alias("ignored_file"), F.col("modified").alias("ignored_modified"),
                    F.col("row").alias("ignored_row"), F.col("col").alias("ignored_col")))


def apply_latest_wins(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Merge records into a fact table, the latest upload's value winning.

    Emulates `MERGE INTO ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT` on
    plain Parquet: existing rows matching a winner's key (month ignoring case)
    take its total; winners without a row are inserted once; records with a
    NULL key part are inserted as they are; other rows are unchanged."""
    cols = ["total", "period_year", "period_month", "facility_id", "drug_id"]
    winners = (_complete(records).groupBy(*KEYS)
               .agg(F.max(F.struct("modified", "file", "row", "col", "total")).alias("w"))
               .select(*KEYS, F.col("w.total").alias("w_total")))
    w = winners.select(F.col("period_year").alias("w_y"), F.upper("period_month").alias("w_m"),
                       F.col("facility_id").alias("w_f"), F.col("drug_id").alias("w_d"), "w_total")
    cond = ((F.col("period_year") == F.col("w_y")) & (F.upper("period_month") == F.col("w_m"))
            & (F.col("facility_id") == F.col("w_f")) & (F.col("drug_id") == F.col("w_d")))
    updated = (existing.join(w, cond, "left")
               .select(F.when(F.col("w_y").isNotNull(), F.col("w_total")).otherwise(F.col("total"))
                       .alias("total"), "period_year", "period_month", "facility_id", "drug_id"))
    ex_keys = existing.select(F.col("period_year").alias("e_y"), F.upper("period_month").alias("e_m"),
                              F.col("facility_id").alias("e_f"), F.col("drug_id").alias("e_d"))
    inserted = (winners.join(ex_keys, (F.col("period_year") == F.col("e_y"))
                             & (F.upper("period_month") == F.col("e_m"))
                             & (F.col("facility_id") == F.col("e_f"))
                             & (F.col("drug_id") == F.col("e_d")), "left_anti")
                .select(F.col("w_total").alias("total"), *KEYS))
    incomplete = records.where(~F.coalesce(
        F.col("period_year").isNotNull() & F.col("period_month").isNotNull()
        & F.col("facility_id").isNotNull() & F.col("drug_id").isNotNull(), F.lit(False))).select(*cols)
    return updated.select(*cols).unionByName(inserted.select(*cols)).unionByName(incomplete)


def facility_name_drift(list_rows: DataFrame, facilities: DataFrame) -> DataFrame:
    """Known facilities whose list rows report another name (the load never
    updates a known code)."""
    counts = (facilities.where(F.col("mflcode").isNotNull())
              .groupBy(F.upper("mflcode").alias("key"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("facility_id")))
    one = counts.where(F.col("n") == 1).select("key", "facility_id")
    reg = facilities.select(F.col("id").alias("facility_id"), F.col("name").alias("registered_name"))
    return (list_rows.join(one, list_rows["code"] == one["key"], "inner")
            .join(reg, "facility_id")
            .where(F.lower("registered_name").isNull()
                   | (F.col("name") != F.lower("registered_name")))
            .groupBy("facility_id", F.col("name").alias("reported_name"))
            .agg(F.first("registered_name").alias("registered_name"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct("file", "modified")).alias("n_uploads"))
            .select("facility_id", "registered_name", "reported_name", "n_rows", "n_uploads"))


def facility_alias_groups(links: DataFrame) -> DataFrame:
    """Groups of codes linked through shared names, to any depth.

    `links` has (code, name). Each code is linked to the smallest code of each
    of its names, so no pair of codes is formed; the groups are the connected
    components, named after their smallest code.
    """
    named = links.where((F.col("code") != "") & (F.col("name") != "")).select("code", "name").distinct()
    first = named.groupBy("name").agg(F.min("code").alias("a"))
    groups = connected_components(named.join(first, "name").select("a", F.col("code").alias("b")))
    labels = groups.groupBy("component").agg(F.min("vertex").alias("group_id"), F.count(F.lit(1)).alias("n_codes"))
    return groups.join(labels, "component").select(F.col("vertex").alias("code"), "group_id", "n_codes")


def facility_links(facilities: DataFrame, list_rows: DataFrame) -> DataFrame:
    """Code-name links: each registered facility, and each list-sheet row."""
    reg = facilities.select(F.upper("mflcode").alias("code"), trim_ws(F.lower("name")).alias("name"))
    return reg.unionByName(list_rows.select("code", "name"))
