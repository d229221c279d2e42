"""Warehouse reports over the loaded facts: supply, consumption and patients
by period, stock cover, completeness, trends and anomalies.

Every report is a DataFrame function of fact and dimension DataFrames. Months
are compared ignoring case and reported title-cased; calendar arithmetic uses
a month index (year * 12 + month - 1) so windows cross year ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridload.functions.text import month_name, month_number, utc_date
from gridload.sources.tables import checkpointed


def cap_month(c: Column | str) -> Column:
    """First character upper-case, the rest lower-case (`jan` -> `Jan`)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def month_index(year: Column | str, month: Column | str) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    return y * 12 + month_number(month) - 1


def titled(df: DataFrame) -> DataFrame:
    return df.withColumn("period_month", cap_month("period_month"))


def facility_county(facilities: DataFrame, subcounties: DataFrame, counties: DataFrame) -> DataFrame:
    """facility_id -> county_id through the facility's subcounty to an existing
    county; a NULL or dangling link places the facility in no county."""
    subs = subcounties.select(F.col("id").alias("subcounty_id"), "county_id")
    known = counties.select(F.col("id").alias("county_id"))
    return (facilities.select(F.col("id").alias("facility_id"), "subcounty_id")
            .join(subs, "subcounty_id", "inner")
            .join(known, "county_id", "inner")
            .select("facility_id", "county_id"))


def monthly_consumption_by_county(consumption: DataFrame, facilities: DataFrame,
                                  subcounties: DataFrame, counties: DataFrame) -> DataFrame:
    fc = facility_county(facilities, subcounties, counties)
    agg = (titled(consumption).join(fc, "facility_id", "left")
           .groupBy("county_id", "period_year", "period_month")
           .agg(F.sum("total").cast("bigint").alias("total_sum"),
                F.countDistinct("facility_id").alias("n_facilities"),
                F.count(F.lit(1)).alias("n_rows")))
    names = counties.select(F.col("id").alias("county_id"), F.col("name").alias("county_name"))
    return (agg.join(names, "county_id", "left")
            .select("county_id", "county_name", "period_year", "period_month", "total_sum",
                    "n_facilities", "n_rows"))


def patients_by_regimen_month(patients: DataFrame, regimens: DataFrame) -> DataFrame:
    agg = (titled(patients)
           .groupBy("regimen_id", "period_year", "period_month")
           .agg(F.sum("total").cast("bigint").alias("patients"),
                F.countDistinct("facility_id").alias("n_facilities"),
                F.count(F.lit(1)).alias("n_rows")))
    codes = regimens.select(F.col("id").alias("regimen_id"), "code")
    return (agg.join(codes, "regimen_id", "left")
            .select("regimen_id", "code", "period_year", "period_month", "patients",
                    "n_facilities", "n_rows"))


FDM = ["facility_id", "drug_id", "period_year", "period_month"]


def _sum_per_key(df: DataFrame, keys: list[str], out: str, measure: str = "total") -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (titled(df).where(cond).groupBy(*keys)
            .agg(F.sum(measure).cast("bigint").alias(out)))


def facility_months_of_stock(stock: DataFrame, consumption: DataFrame) -> DataFrame:
    s = _sum_per_key(stock, FDM, "soh")
    c = _sum_per_key(consumption, FDM, "consumed")
    return (s.join(c, FDM, "inner")
            .withColumn("months_of_stock",
                        F.when(F.col("consumed") != 0, F.col("soh") / F.col("consumed")))
            .select(*FDM, "soh", "consumed", "months_of_stock"))


def stockout_facility_months(stock: DataFrame, consumption: DataFrame) -> DataFrame:
    s = _sum_per_key(stock, FDM, "soh")
    c = _sum_per_key(consumption, FDM, "consumed")
    return (s.join(c, FDM, "inner")
            .where((F.col("soh") == 0) & (F.col("consumed") > 0))
            .select(*FDM, "consumed"))


def national_months_of_stock(national: DataFrame, drug_list: DataFrame) -> DataFrame:
    names = drug_list.select(F.col("id").alias("drug_id"), "name")
    n = national.where(F.col("drug_id").isNotNull())
    issues = F.col("issues")
    return (n.join(names, "drug_id", "left")
            .select("drug_id", "name", "period_year", "period_month",
                    F.col("issue_total").alias("issues"), F.col("soh_total").alias("soh"),
                    F.col("supplier_total").alias("supplier"),
                    F.col("received_total").alias("received"))
            .withColumn("months_of_stock", F.when(issues != 0, F.col("soh") / issues))
            .withColumn("supply_months",
                        F.when(issues != 0, (F.col("soh").cast("bigint") + F.col("supplier")) / issues)))


def reporting_completeness(consumption: DataFrame, facilities: DataFrame,
                           subcounties: DataFrame, counties: DataFrame) -> DataFrame:
    """Share of each county's facilities with any consumption row per period.

    The grain is county x period, so counties (a dimension) are paired with
    the periods present (a calendar of a few hundred months at most)."""
    fc = facility_county(facilities, subcounties, counties)
    cons = titled(consumption)
    periods = cons.select("period_year", "period_month").distinct()
    per_county = fc.groupBy("county_id").agg(F.countDistinct("facility_id").alias("n_facilities"))
    reporting = (cons.where(F.col("facility_id").isNotNull())
                 .select("facility_id", "period_year", "period_month").distinct()
                 .join(fc, "facility_id", "inner")
                 .groupBy("county_id", "period_year", "period_month")
                 .agg(F.countDistinct("facility_id").alias("n_reporting")))
    grid_ = per_county.crossJoin(periods)
    return (grid_.join(reporting, ["county_id", "period_year", "period_month"], "left")
            .select("county_id", "period_year", "period_month", "n_facilities",
                    F.coalesce("n_reporting", F.lit(0)).cast("bigint").alias("n_reporting"))
            .withColumn("rate", F.col("n_reporting") / F.col("n_facilities")))


def national_vs_facility_reconciliation(consumption: DataFrame, national: DataFrame) -> DataFrame:
    keys = ["drug_id", "period_year", "period_month"]
    f = _sum_per_key(consumption, keys, "facility_consumed")
    n = _sum_per_key(national, keys, "national_issued", measure="issue_total")
    return (f.join(n, keys, "full")
            .withColumn("difference", F.col("national_issued") - F.col("facility_consumed"))
            .select(*keys, "facility_consumed", "national_issued", "difference"))


def top_consuming_facilities(consumption: DataFrame, k: int = 5) -> DataFrame:
    """Top k facilities per drug and month; the per-group limit is applied
    before the shuffle (Spark plans a WindowGroupLimit)."""
    s = _sum_per_key(consumption, ["drug_id", "period_year", "period_month", "facility_id"], "consumed")
    w = Window.partitionBy("drug_id", "period_year", "period_month").orderBy(
        F.col("consumed").desc(), F.col("facility_id").asc())
    return (s.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("drug_id", "period_year", "period_month", "rank", "facility_id", "consumed"))


def _monthly(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Sum per keys and calendar month, for months named Jan..Dec only."""
    return (df.where(month_number("period_month").isNotNull())
            .withColumn("period_month", cap_month("period_month"))
            .transform(lambda d: _sum_per_key(d, keys + ["period_year", "period_month"], out))
            .withColumn("midx", month_index("period_year", "period_month")))


def consumption_rolling_average(consumption: DataFrame) -> DataFrame:
    m = _monthly(consumption, ["facility_id", "drug_id"], "consumed")
    w = Window.partitionBy("facility_id", "drug_id").orderBy("midx").rangeBetween(-2, 0)
    return (m.withColumn("n_months", F.count(F.lit(1)).over(w).cast("int"))
            .withColumn("avg_3m", F.avg("consumed").over(w).cast("double"))
            .select(*FDM, "consumed", "n_months", "avg_3m"))


def patients_month_over_month(patients: DataFrame) -> DataFrame:
    m = _monthly(patients, ["facility_id", "regimen_id"], "patients")
    w = Window.partitionBy("facility_id", "regimen_id").orderBy("midx").rangeBetween(-1, -1)
    return (m.withColumn("previous", F.sum("patients").over(w).cast("bigint"))
            .withColumn("change", F.col("patients") - F.col("previous"))
            .select("facility_id", "regimen_id", "period_year", "period_month", "patients",
                    "previous", "change"))


def consumption_year_over_year(consumption: DataFrame) -> DataFrame:
    yearly = (consumption.where(F.col("drug_id").isNotNull())
              .groupBy("drug_id", "period_year")
              .agg(F.sum("total").cast("bigint").alias("consumed"),
                   F.countDistinct("facility_id").alias("n_facilities")))
    w = Window.partitionBy("drug_id").orderBy("period_year").rangeBetween(-1, -1)
    prev = F.sum("consumed").over(w).cast("bigint")
    return (yearly.withColumn("previous", prev)
            .withColumn("growth", F.when(F.col("previous") != 0,
                                         (F.col("consumed") - F.col("previous")) / F.col("previous")))
            .select("drug_id", "period_year", "consumed", "n_facilities", "previous", "growth"))


def regimen_share_by_county(patients: DataFrame, facilities: DataFrame,
                            subcounties: DataFrame, counties: DataFrame) -> DataFrame:
    fc = facility_county(facilities, subcounties, counties)
    keys = ["county_id", "period_year", "period_month"]
    s = (titled(patients).where(F.col("regimen_id").isNotNull())
         .join(fc, "facility_id", "inner")
         .groupBy(*keys, "regimen_id")
         .agg(F.sum("total").cast("bigint").alias("patients")))
    tot = F.sum("patients").over(Window.partitionBy(*keys))
    return (s.withColumn("share", F.when(tot != 0, F.col("patients") / tot))
            .select(*keys, "regimen_id", "patients", "share"))


def consumption_anomalies(consumption: DataFrame, k: float = 5.0, min_months: int = 6) -> DataFrame:
    """Facility-drug months far from the pair's median, scored by the median
    absolute deviation. Groups are one facility-drug pair's months."""
    s = _sum_per_key(consumption, FDM, "consumed")
    pair = ["facility_id", "drug_id"]
    med = (s.groupBy(*pair)
           .agg(F.count(F.lit(1)).alias("n"), F.percentile("consumed", 0.5).alias("median"))
           .where(F.col("n") >= min_months))
    dev = s.join(med, pair, "inner").withColumn("dev", F.abs(F.col("consumed") - F.col("median")))
    mad = dev.groupBy(*pair).agg(F.percentile("dev", 0.5).alias("mad"))
    return (dev.join(mad, pair, "inner")
            .where(F.col("mad") > 0)
            .withColumn("score", F.col("dev") / F.col("mad"))
            .where(F.col("score") > k)
            .select(*FDM, "consumed", F.col("median").cast("double").alias("median"),
                    F.col("mad").cast("double").alias("mad"), "score"))


def approx_reporting_facilities(consumption: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct reporting facilities per month from mergeable HLL sketches;
    small counts are exact (the sketch keeps exact coupons until it fills)."""
    return (titled(consumption)
            .groupBy("period_year", "period_month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("facility_id", lg_k)).alias("approx_facilities")))


def approx_consumption_quantiles(consumption: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (consumption.where(F.col("drug_id").isNotNull())
            .groupBy("drug_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("drug_id", "n_rows", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def consumption_forecast(consumption: DataFrame, window_months: int = 3) -> DataFrame:
    """Consumption per facility and drug in the month after the latest loaded
    one: the mean of the pair's monthly totals within the last `window_months`
    calendar months (months without a report don't count). Pairs without a
    report in that span have no forecast."""
    pair = ["facility_id", "drug_id"]
    totals = (_monthly(consumption.dropna(subset=pair).repartition(*pair), pair, "consumed").groupBy(*pair)
              .agg(F.count(F.lit(1)).alias("n_history"), F.max("midx").alias("last"), F.collect_list(F.struct("midx", "consumed")).alias("months")))
    # Both the latest month and the forecasts need these rows: few, while the history is long.
    totals = checkpointed(totals.withColumn("months", F.filter("months", lambda m: m["midx"] > F.col("last") - window_months)))
    latest = totals.agg(F.max("last").alias("last_idx"))  # one row
    recent = (totals.crossJoin(latest).where(F.col("last") > F.col("last_idx") - window_months)
              .select(*pair, "last_idx", "n_history", F.explode("months").alias("m")).where(F.col("m.midx") > F.col("last_idx") - window_months)
              .groupBy(*pair, "last_idx", "n_history")
              .agg(F.avg("m.consumed").alias("forecast"), F.count(F.lit(1)).alias("n_recent")))
    nxt = F.col("last_idx") + 1
    return recent.select(*pair,
                         F.floor(nxt / 12).cast("int").alias("period_year"),
                         month_name(nxt % 12 + 1).alias("period_month"),
                         F.col("forecast").cast("double").alias("forecast"),
                         F.col("n_recent").cast("int").alias("n_months_used"),
                         F.col("n_history").cast("bigint").alias("n_history"))



def _monthly_totals(df: DataFrame, out: str) -> DataFrame:
    """Totals per facility, drug and month index; rows with a NULL part don't count."""
    return (df.withColumn("month", month_index("period_year", "period_month"))
            .dropna(subset=["month", "facility_id", "drug_id", "total"])
            .groupBy("facility_id", "drug_id", "month").agg(F.sum("total").alias(out)))


def _calendar(month: str = "month") -> list[Column]:
    """period_year and period_month of a month index."""
    return [F.expr(f"cast({month} div 12 as int)").alias("period_year"), month_name(F.col(month) % 12 + 1).alias("period_month")]


def stock_cover(stock: DataFrame, consumption: DataFrame, months: int = 3) -> DataFrame:
    """Stock on hand per facility, drug and month with what is `needed` to hold
    `months` months of usage, and the `surplus` beyond it.

    Usage is the mean of the monthly consumption in the stock's month and the two
    before it; months without reports don't count. All steps are exact."""
    rows = (consumption.withColumnRenamed("total", "used").unionByName(stock.withColumnRenamed("total", "soh"), allowMissingColumns=True)
            .withColumn("month", month_index("period_year", "period_month")).dropna(subset=["month", "facility_id", "drug_id"]))
    # Rows move once, to their facility and drug, where all months meet.
    totals = (rows.select("facility_id", "drug_id", "month", "used", "soh").repartition("facility_id", "drug_id")
              .groupBy("facility_id", "drug_id", "month").agg(F.sum("used").alias("used"), F.sum("soh").alias("soh")))
    spread = F.array(*[F.struct((F.col("month") + i).alias("month"), "used", F.when(F.lit(i == 0), F.col("soh")).alias("soh")) for i in range(3)])
    cover = (totals.select("facility_id", "drug_id", F.inline(spread)).groupBy("facility_id", "drug_id", "month")
             .agg(F.sum("used").alias("used"), F.count("used").alias("n"), F.sum("soh").alias("soh")).where("soh is not null and n > 0"))
    short = F.lit(months) * F.col("used") - F.col("n") * F.col("soh")  # n times what is needed
    return (cover.withColumn("short", short)
            .select("facility_id", "drug_id", "month", "soh", F.expr("(greatest(short, 0) + n - 1) div n").alias("needed"),
                    F.expr("greatest(-short, 0) div n").alias("surplus")))


def resupply_orders(stock: DataFrame, consumption: DataFrame, national: DataFrame, months: int = 3) -> DataFrame:
    """What every facility needs of each drug to hold `months` months of stock, and
    its share of the national stock.

    If all needs for a drug and month exceed the national stock, it is shared in
    proportion, rounded down; without a national report the share is NULL. All steps
    are exact."""
    orders = checkpointed(stock_cover(stock, consumption, months))  # read twice
    asked = orders.groupBy("drug_id", "month").agg(F.sum("needed").alias("asked"))
    available = (national.select("drug_id", month_index("period_year", "period_month").alias("month"),
                                 F.greatest("soh_total", F.lit(0)).cast("decimal(19,0)").alias("available"))
                 .dropna())
    share = F.expr("case when asked <= available then needed else cast(needed as decimal(19,0)) * available div asked end")
    return (orders.join(asked.join(available, ["drug_id", "month"], "left"), ["drug_id", "month"])
            .select("facility_id", "drug_id", *_calendar(), "soh", "needed",
                    F.when(F.col("available").isNotNull(), share).alias("allocated")))


def redistribute_stock(stock: DataFrame, consumption: DataFrame, facilities: DataFrame, subcounties: DataFrame,
                       months: int = 3) -> DataFrame:
    """Transfers of surplus stock to facilities of the same county that run short.

    In each county, drug and month the surplus units lie end to end in order of the
    giving facilities, the needed units likewise, and units at the same place meet.
    So facilities meet where a stretch of one overlaps one of the other: the ends of
    all stretches, in order, cut the line into pieces with one giver and one taker
    each, and no facilities are paired to find them."""
    group = ["county_id", "drug_id", "month"]
    places = (facilities.select(F.col("id").alias("facility_id"), "subcounty_id")
              .join(subcounties.select(F.col("id").alias("subcounty_id"), "county_id"), "subcounty_id")
              .where("county_id is not null").groupBy("facility_id").agg(F.min("county_id").alias("county_id")))
    cover = stock_cover(stock, consumption, months).join(places, "facility_id")
    up_to_here = Window.partitionBy(*group).orderBy("facility_id")
    ends = (cover.select(*group, "facility_id", "surplus", "needed", F.sum("surplus").over(up_to_here).alias("given"),
                         F.sum("needed").over(up_to_here).alias("taken"))
            .where("surplus > 0 or needed > 0")
            .groupBy(*group, F.when(F.col("surplus") > 0, F.col("given")).otherwise(F.col("taken")).alias("end"))
            .agg(F.max(F.when(F.col("surplus") > 0, F.col("facility_id"))).alias("giver"),
                 F.max(F.when(F.col("needed") > 0, F.col("facility_id"))).alias("taker")))
    in_order = Window.partitionBy(*group).orderBy("end")
    onwards = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (ends.select(*group, (F.col("end") - F.lag("end", 1, 0).over(in_order)).alias("quantity"),
                        F.first("giver", ignorenulls=True).over(onwards).alias("from_facility_id"),
                        F.first("taker", ignorenulls=True).over(onwards).alias("to_facility_id"))
            .where("from_facility_id is not null and to_facility_id is not null")
            .select("county_id", "drug_id", *_calendar(), "from_facility_id", "to_facility_id", "quantity"))


def trace_stock_losses(national: DataFrame, stock: DataFrame, consumption: DataFrame) -> DataFrame:
    """What goes missing of each drug in the national store, and on the way to the
    facilities, month by month.

    The store's loss is what its own figures for a month and the one before leave
    unexplained. What arrived is worked out from facilities with stock for both
    months and consumption in this one; without such a facility it is NULL."""
    def with_next(df: DataFrame, keys: list[str], now: dict[str, str], then: dict[str, str]) -> DataFrame:
        """Each row as figures of its month, and as figures of the month after."""
        names = [*now, *then]
        rows = [df.select(*keys, (F.col("month") + shift).alias("month"), *[F.expr(own.get(n, "cast(null as bigint)")).alias(n) for n in names])
                for shift, own in ((0, now), (1, then))]
        return rows[0].unionByName(rows[1])

    store = (national.withColumn("month", month_index("period_year", "period_month"))
             .dropna(subset=["month", "drug_id", "soh_total", "received_total", "issue_total"]))
    measures = {"closing": "cast(soh_total as bigint)", "received": "cast(received_total as bigint)", "issued": "cast(issue_total as bigint)"}
    store = (with_next(store, ["drug_id"], measures, {"opening": "cast(soh_total as bigint)"}).groupBy("drug_id", "month")
             .agg(*[F.sum(n).alias(n) for n in ("opening", *measures)]).dropna())
    held = with_next(_monthly_totals(stock, "soh"), ["facility_id", "drug_id"], {"closing": "soh"}, {"opening": "soh"})
    used = _monthly_totals(consumption, "used")
    arrived = (held.unionByName(used, allowMissingColumns=True).groupBy("facility_id", "drug_id", "month")
               .agg(*[F.sum(n).alias(n) for n in ("opening", "closing", "used")]).dropna()
               .groupBy("drug_id", "month")
               .agg(F.count("*").alias("n_facilities"), F.sum(F.expr("closing - opening + used")).alias("arrived")))
    return (store.join(arrived, ["drug_id", "month"], "left")
            .select("drug_id", *_calendar(), "opening", "received", "issued", "closing",
                    F.expr("opening + received - issued - closing").alias("store_loss"),
                    F.coalesce("n_facilities", F.lit(0)).cast("bigint").alias("n_facilities"), "arrived",
                    (F.col("issued") - F.col("arrived")).alias("transit_loss")))


def nowcast_consumption(records: DataFrame) -> DataFrame:
    """Final consumption of each drug and month, estimated from what was known so
    many months after it. `records` are consumption records with their uploads.

    Months that are old enough tell by how much known figures grow from one delay to
    the next; the growth still to come is applied to every month. The first figure
    for a facility, drug and month counts."""
    at = utc_date("modified")
    key = ["facility_id", "drug_id", "month"]
    first = (records.withColumn("month", month_index("period_year", "period_month")).dropna(subset=[*key, "total"])
             .groupBy(*key).agg(F.min(F.struct("modified", "file", "row", "col", "total")).alias("first"))
             .select("drug_id", "month", "first.total", "first.modified")
             .withColumn("arrived", F.year(at) * 12 + F.month(at) - 1))
    known = first.groupBy("drug_id", "month", F.greatest(F.col("arrived") - F.col("month"), F.lit(0)).alias("delay")).agg(F.sum("total").alias("total"))
    span = first.agg(F.max("arrived").alias("now"), F.max(F.greatest(F.col("arrived") - F.col("month"), F.lit(0))).alias("longest"))  # one row
    delays = F.explode(F.sequence(F.lit(0), F.least(F.greatest(F.col("now") - F.col("month"), F.lit(0)), F.col("longest"))))
    every = known.select("drug_id", "month").distinct().crossJoin(span).select("drug_id", "month", delays.alias("delay"), F.lit(0).cast("bigint").alias("total"))
    by_delay = Window.partitionBy("drug_id", "month").orderBy("delay")
    known = (known.unionByName(every).groupBy("drug_id", "month", "delay").agg(F.sum("total").alias("total"))
             .select("drug_id", "month", "delay", F.sum("total").over(by_delay).alias("known"))
             .withColumn("later", F.lead("known").over(by_delay)))
    growth = (known.where("later is not null").groupBy("delay").agg(F.sum("later").alias("later"), F.sum("known").alias("known"))
              .select("delay", F.when(F.col("known") == 0, 1.0).otherwise(F.col("later") / F.col("known")).alias("growth")))
    # One row for each month of delay.
    to_come = growth.select("delay", F.product("growth").over(Window.orderBy(F.col("delay").desc())).alias("to_come"))
    return (known.join(to_come, "delay", "left")
            .select("drug_id", *_calendar(), F.col("delay").cast("int").alias("delay"), "known",
                    (F.col("known") * F.coalesce("to_come", F.lit(1.0))).alias("estimate")))


def facility_history(rows: DataFrame) -> DataFrame:
    """Versions of each facility's reported name and county, with the months they
    held. `rows` are list-sheet rows with their upload and period.

    The last report for a month counts. Months without a report don't end a version,
    and a name that comes back starts a new one."""
    known = (rows.withColumn("month", month_number("period_month"))
             .where(F.col("month").isNotNull() & F.col("period_year").between(1, 9999))
             .withColumn("from_month", F.make_date("period_year", "month", F.lit(1)))
             .withColumn("county", F.when(F.col("county") != "", F.col("county"))))
    monthly = (known.groupBy(F.col("code").alias("mflcode"), "from_month")
               .agg(F.max(F.struct("modified", "file", "row", F.struct("name", "county").alias("version"))).alias("last"))
               .select("mflcode", "from_month", "last.version"))
    months = Window.partitionBy("mflcode").orderBy("from_month")
    return (monthly.withColumn("before", F.lag("version").over(months))
            .where(F.col("before").isNull() | (F.col("version") != F.col("before")))
            .select("mflcode", "from_month", F.lead("from_month").over(months).alias("to_month"), "version.*"))
