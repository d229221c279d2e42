"""Resolving names to dimension ids and keeping only new rows.

Lookups join against the dimension grouped by its folded key, with the number
of matching rows and the lowest id. That keeps a lookup from ever multiplying
records (a key with several rows is reported as ambiguous instead) and makes
the dimension side one row per key.

First-write-wins is an aggregation, not a window: `min(struct(order..., row))`
per natural key. `new_records` moves records once, both for it and for the comparison
with the rows that a table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridload.functions.text import drug_label
from gridload.sources.tables import checkpointed


def drug_list(drugs: DataFrame, generics: DataFrame, formulations: DataFrame) -> DataFrame:
    """Drug id, display label and pack size for drugs with a generic and a
    formulation that exist; ordered by id. Several drugs may share a label."""
    g = generics.select(F.col("id").alias("g_id"), F.col("name").alias("g_name"), "abbreviation")
    f = formulations.select(F.col("id").alias("f_id"), F.col("name").alias("f_name"))
    return (drugs
            .join(g, drugs["generic_id"] == g["g_id"], "inner")
            .join(f, drugs["formulation_id"] == f["f_id"], "inner")
            .select("id",
                    drug_label("g_name", "abbreviation", "strength", "f_name").alias("name"),
                    F.col("packsize").alias("pack_size"))
            .orderBy("id"))


def drug_labels(drugs: DataFrame, generics: DataFrame, formulations: DataFrame) -> DataFrame:
    return drug_list(drugs, generics, formulations).select("id", F.col("name").alias("label"))


def key_counts(dim: DataFrame, keys: dict[str, Column], id_col: str = "id") -> DataFrame:
    """Dimension grouped by folded key: key columns, n_ids and min_id.
    Rows whose key has a NULL part never match and are left out."""
    cond = None
    for c in keys.values():
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    return (dim.where(cond)
            .groupBy(*[c.alias(n) for n, c in keys.items()])
            .agg(F.count(F.lit(1)).alias("n_ids"), F.min(id_col).alias("min_id")))


def lookup(records: DataFrame, counts: DataFrame, on: dict[str, Column], out: str) -> DataFrame:
    """Left-join records to a `key_counts` table.

    The dimension side has one row per key. Spark broadcasts it when its measured
    size allows and shuffles both sides otherwise. Loads look names up once per sheet
    row and header column, before records are made of them, so no key is very hot.

    `on` maps each key column of `counts` to the record-side expression. Adds
    `<out>_matches` (0 when unmatched or the record's key is NULL) and `<out>`,
    the id when exactly one row matches, else NULL.
    """
    side = counts.select(*[F.col(k).alias(f"__k_{out}_{k}") for k in on],
                         F.col("n_ids").alias(f"__n_{out}"), F.col("min_id").alias(f"__id_{out}"))
    cond = None
    for k, expr in on.items():
        c = expr == F.col(f"__k_{out}_{k}")
        cond = c if cond is None else cond & c
    joined = records.join(side, cond, "left")
    n = F.coalesce(F.col(f"__n_{out}"), F.lit(0))
    return (joined
            .withColumn(f"{out}_matches", n)
            .withColumn(out, F.when(n == 1, F.col(f"__id_{out}")))
            .drop(*[f"__k_{out}_{k}" for k in on], f"__n_{out}", f"__id_{out}"))


def first_subcounty(counties: DataFrame, subcounties: DataFrame) -> DataFrame:
    """Each county's lowest subcounty id (NULL when it has none) and count."""
    per = (subcounties.where(F.col("county_id").isNotNull())
           .groupBy("county_id")
           .agg(F.min("id").alias("subcounty_id"), F.count(F.lit(1)).alias("n_subcounties")))
    return (counties.select(F.col("id").alias("county_id"))
            .join(per, "county_id", "left")
            .select("county_id", "subcounty_id",
                    F.coalesce("n_subcounties", F.lit(0)).cast("bigint").alias("n_subcounties")))


def _all_not_null(cols: list[str]) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def first_write_wins(records: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first record per natural key in `order`; records with a NULL
    key part are all kept, as sequential inserts would leave them."""
    complete = _all_not_null(keys)
    others = [c for c in records.columns if c not in keys and c not in order]
    winners = (records.where(complete)
               .groupBy(*keys)
               .agg(F.min(F.struct(*order, *others)).alias("w"))
               .select(*keys, *[F.col(f"w.{c}").alias(c) for c in order + others]))
    return winners.select(*records.columns).unionByName(records.where(~complete))


def absent_rows(records: DataFrame, existing: DataFrame, keys: list[str],
                fold: tuple[str, ...] = ("period_month",)) -> DataFrame:
    """Records whose natural key the existing table does not hold. Columns in
    `fold` compare ignoring case; a NULL key part never matches."""
    ex = existing.select(*[(F.upper(k) if k in fold else F.col(k)).alias(f"__e_{k}") for k in keys])
    cond = None
    for k in keys:
        left = F.upper(F.col(k)) if k in fold else F.col(k)
        c = left == F.col(f"__e_{k}")
        cond = c if cond is None else cond & c
    return records.join(ex, cond, "left_anti")


def new_records(records: DataFrame, existing: DataFrame, keys: list[str], order: list[str],
                fold: tuple[str, ...] = ("period_month",)) -> DataFrame:
    """What `absent_rows` leaves of `first_write_wins`.

    Records move to their key with the `fold` columns in upper case, where the existing
    rows meet them too. Few records share a key, so nothing is gained by sorting and
    grouping them before. Records with a NULL key part match nothing and stay where
    they are, however many there are."""
    complete = _all_not_null(keys)
    folded = {f"__{k}": F.upper(k) for k in keys if k in fold}
    places = [f"__{k}" if k in fold else k for k in keys]
    others = [c for c in records.columns if c not in keys and c not in order]
    first = (records.where(complete).withColumns(folded).repartition(*places)
             .groupBy(*keys, *folded).agg(F.min(F.struct(*order, *others)).alias("w")))
    held = existing.where(_all_not_null(keys)).select(*[(F.upper(k) if k in fold else F.col(k)).alias(p) for k, p in zip(keys, places)])
    new = first.join(held, places, "left_anti").select(*keys, *[F.col(f"w.{c}").alias(c) for c in order + others])
    return new.select(*records.columns).unionByName(records.where(~complete))


def global_row_number(df: DataFrame, order: list[str], out: str = "rn") -> DataFrame:
    """1-based position of every row in `order`, computed without moving all
    rows into one task: rows are range-partitioned and sorted, each partition
    counts its rows, and a running sum of the (few) partition counts gives
    each partition its offset."""
    parted = (df.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id()))
    # Counts and positions must come from one run of the partitioning: its
    # bounds are sampled and may differ in another.
    parted = checkpointed(parted)
    local = Window.partitionBy("__pid").orderBy(*order)
    numbered = parted.withColumn("__local", F.row_number().over(local))
    counts = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"))
    return (numbered.join(offsets, "__pid")
            .withColumn(out, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local")).cast("bigint"))
            .drop("__pid", "__local", "__off"))
