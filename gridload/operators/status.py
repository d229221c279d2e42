"""Sheet and upload outcomes of a batch, and the run report (ledger)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCESS = "Sheet Import Success!"
FAILURE = "Sheet Import Failed!"


def sheet_status(routed: DataFrame, uploads: DataFrame, rejects: DataFrame) -> DataFrame:
    """Each routed target sheet of an upload with a valid name: imported when
    none of its records was rejected. Duplicates, rows already present and
    unmatched ids do not fail a sheet."""
    good = uploads.where(~F.col("bad_name")).select("file", "modified")
    counts = (rejects.where(F.col("sheet").isNotNull())
              .groupBy("file", "modified", "sheet")
              .agg(F.count(F.lit(1)).alias("n_rejects")))
    return (routed.select("file", "modified", "sheet")
            .join(good, ["file", "modified"], "left_semi")
            .join(counts, ["file", "modified", "sheet"], "left")
            .select("file", "modified", "sheet",
                    F.coalesce("n_rejects", F.lit(0)).cast("bigint").alias("n_rejects"))
            .withColumn("ok", F.col("n_rejects") == 0)
            .withColumn("message", F.when(F.col("ok"), F.lit(SUCCESS)).otherwise(F.lit(FAILURE)))
            .select("file", "modified", "sheet", "ok", "message", "n_rejects"))


def file_status(uploads: DataFrame, routed: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row per upload: ok when nothing failed at file level and every
    target sheet imported; n_sheets routed target sheets; n_rejects all its
    rejects. An upload with no target sheet is ok."""
    sheets = routed.groupBy("file", "modified").agg(F.countDistinct("sheet").alias("n_sheets"))
    rej = rejects.groupBy("file", "modified").agg(
        F.count(F.lit(1)).alias("n_rejects"),
        F.max(F.col("reason").isin("bad_file_name", "unreadable")).alias("file_failed"))
    return (uploads.select("file", "modified", "unreadable")
            .join(sheets, ["file", "modified"], "left")
            .join(rej, ["file", "modified"], "left")
            .select("file", "modified",
                    (F.coalesce("n_rejects", F.lit(0)) == 0).alias("ok"),
                    F.when(F.col("unreadable"), F.lit(0))
                    .otherwise(F.coalesce("n_sheets", F.lit(0))).cast("int").alias("n_sheets"),
                    F.coalesce("n_rejects", F.lit(0)).cast("bigint").alias("n_rejects")))


def route_files(file_status_df: DataFrame) -> DataFrame:
    """Run report: completed or failed, a failed upload naming its log."""
    ok = F.col("ok")
    return file_status_df.select(
        "file", "modified", "ok",
        F.when(ok, F.lit("completed")).otherwise(F.lit("failed")).alias("disposition"),
        F.when(ok, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("Failed_"), F.col("file"), F.lit(".log"))).alias("log_name"),
        "n_sheets", "n_rejects")
