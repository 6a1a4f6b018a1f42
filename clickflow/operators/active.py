"""Active-device counts: daily (DAU), per day across apps, monthly, rolling, new and linked.

A *counted* row has a device id that is not null, ``''`` or the header-like ``'device_id'``,
and a country that is not null or ``''``.  Values compare exactly, so ``'ZA'`` and ``'za '``
are countries of their own and an upper-case id differs from its lower-case form.  A day is
always the folder's day, never the event's own time.

Exact distinct counts plan as two hash aggregations: the first shuffles on the group plus
the device (with map-side partial aggregation), the second on the group alone.  A dominant
group such as one brand or the all-zero placeholder device therefore never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clickflow.operators.filters import drop_header_rows, drop_missing_country, partition_filter
from clickflow.schemas import KEYS, PLACEHOLDER_DEVICE_IDS
from clickflow.sources.events import folder_date
from clickflow.spec import SpecLike

# Log2 of the HyperLogLog buckets of approximate counts: 2^14 buckets give a relative
# standard error near 0.8%, so a 5% error bound is more than six standard errors away.
HLL_LG_K = 14


def counted_device(column: str = "device_id") -> Column:
    """True where the device id is usable: not null, not ``''`` and not ``'device_id'``."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*PLACEHOLDER_DEVICE_IDS)


def counted_rows(df: DataFrame) -> DataFrame:
    """Rows with a usable device and a present country."""
    return drop_missing_country(drop_header_rows(df)).where(counted_device())


def dau_by_country(device_country: DataFrame, spec: SpecLike | None = None) -> DataFrame:
    """Distinct devices per partition and country (``customer_count``).

    Input: folder keys, ``device_id`` and ``country``.  A country without counted devices
    has no row; repeating or reordering rows changes nothing.
    """
    rows = counted_rows(partition_filter(device_country, spec))
    return rows.groupBy(*KEYS, "country").agg(
        F.count_distinct("device_id").alias("customer_count")
    )


def approx_dau_by_country(device_country: DataFrame, spec: SpecLike | None = None) -> DataFrame:
    """As :func:`dau_by_country`, with HyperLogLog estimates instead of exact counts.

    The set of (partition, country) rows is exact and every estimate is at least 1; one
    shuffle of fixed-size sketches replaces the per-device shuffle of the exact count.
    """
    rows = counted_rows(partition_filter(device_country, spec))
    return rows.groupBy(*KEYS, "country").agg(
        F.greatest(
            F.hll_sketch_estimate(F.hll_sketch_agg("device_id", HLL_LG_K)), F.lit(1)
        ).alias("customer_count")
    )


def dau_by_country_day(device_country: DataFrame) -> DataFrame:
    """Distinct devices per brand, day and country over all trackers and channels."""
    return (
        counted_rows(device_country)
        .groupBy("brand", "year", "month", "day", "country")
        .agg(F.count_distinct("device_id").alias("customer_count"))
    )


def monthly_active_devices(device_country: DataFrame) -> DataFrame:
    """Distinct devices per brand, folder year and month, and country."""
    return (
        counted_rows(device_country)
        .groupBy("brand", "year", "month", "country")
        .agg(F.count_distinct("device_id").alias("active_devices"))
    )


def daily_device_sketches(device_country: DataFrame) -> DataFrame:
    """One mergeable HyperLogLog sketch per brand, day and country (``sketch`` binary).

    Stored per day, the sketches let any month or date range be estimated by merging,
    without rescanning events.
    """
    return (
        counted_rows(device_country)
        .groupBy("brand", "year", "month", "day", "country")
        .agg(F.hll_sketch_agg("device_id", HLL_LG_K).alias("sketch"))
    )


def approx_monthly_active_devices(daily_sketches: DataFrame) -> DataFrame:
    """Monthly estimate per brand, year, month and country, merged from daily sketches."""
    return daily_sketches.groupBy("brand", "year", "month", "country").agg(
        F.greatest(
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), F.lit(1)
        ).alias("active_devices")
    )


def rolling_active_devices(device_country: DataFrame, days: int = 7) -> DataFrame:
    """Distinct devices per brand and country over the ``days`` folder days ending on each day.

    Each distinct device-day stands for the days from it up to the device's next active day,
    at most ``days`` of them and none after the latest folder day of the input.  So a device
    has one row per day and plain counts suffice.  Days with a non-empty window get a row.
    """
    daily = (
        counted_rows(device_country)
        .select("brand", "country", "device_id", folder_date().alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    last_day = device_country.select(F.max(folder_date()).alias("last")).first()["last"]
    if last_day is None:
        return daily.select(
            "brand", "country", F.lit("").alias("year"), F.lit("").alias("month"),
            F.lit("").alias("day"), F.lit(0).cast("long").alias("active_7d"),
        ).limit(0)
    following = F.lead("d").over(Window.partitionBy("brand", "country", "device_id").orderBy("d"))
    until = F.least(F.date_add("d", days - 1), F.date_sub(following, 1), F.lit(last_day))
    spread = daily.select("brand", "country", "d", until.alias("until")).select(
        "brand", "country", F.explode(F.sequence("d", "until")).alias("w")
    )
    counts = spread.groupBy("brand", "country", "w").agg(F.count(F.lit(1)).alias("active_7d"))
    return counts.select(
        "brand",
        "country",
        F.date_format("w", "yyyy").alias("year"),
        F.date_format("w", "MM").alias("month"),
        F.date_format("w", "dd").alias("day"),
        "active_7d",
    )


def new_devices_by_day(device_country: DataFrame) -> DataFrame:
    """Per brand and folder day: distinct active devices and those seen for the first time.

    A device's first day is its earliest folder day within the brand.  Device-days are made
    distinct first, so the per-device window holds at most one row per day.
    """
    days = (
        device_country.where(counted_device())
        .select("brand", "device_id", "year", "month", "day", folder_date().alias("d"))
        .distinct()
    )
    first = Window.partitionBy("brand", "device_id")
    flagged = days.withColumn("is_new", F.col("d") == F.min("d").over(first))
    return flagged.groupBy("brand", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_devices"),
    )


def device_country_overlap(device_country: DataFrame) -> DataFrame:
    """Per partition: distinct devices, distinct (device, country) pairs, multi-country devices."""
    per_device = (
        counted_rows(device_country)
        .groupBy(*KEYS, "device_id")
        .agg(F.count_distinct("country").alias("n_countries"))
    )
    return per_device.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("n_countries").cast("long").alias("country_rows"),
        F.count(F.when(F.col("n_countries") >= 2, 1)).alias("multi_country_devices"),
    )


def heaviest_devices(device_country: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` device ids by event count, with their partition and country spread.

    Ordered by events descending, then device id ascending by code point (Spark compares
    strings by UTF-8 bytes, which is code-point order); ``rank`` is the 1-based position.
    The top-k is a bounded ordered take, so no global sort of all devices is needed.
    """
    part = F.concat_ws("\u0000", *[F.col(c) for c in KEYS])
    country = F.when(F.col("country").isNotNull() & (F.col("country") != ""), F.col("country"))
    per_device = (
        device_country.where(counted_device())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(part).alias("partitions"),
            F.count_distinct(country).alias("countries"),
        )
    )
    top = per_device.orderBy(F.col("events").desc(), F.col("device_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("device_id").asc())),
    )
    return ranked.select(
        F.col("rank").cast("int"), "device_id", "events", "partitions", "countries"
    )


def user_device_links(user_devices: DataFrame) -> DataFrame:
    """Per brand and logged-in user: distinct devices, events, first and last folder day.

    Input: folder keys, ``device_id`` and ``user_id``; rows without a usable device or with
    a null or empty user id are ignored.
    """
    rows = user_devices.where(
        counted_device() & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    ).withColumn("d", folder_date())
    return rows.groupBy("brand", "user_id").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("events"),
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
    )


def weekly_retention(device_country: DataFrame) -> DataFrame:
    """Per brand, country and week: active devices and those active again the next week.

    Weeks start on Monday and come from folder days.  Only weeks whose following week is
    over by the latest folder day of the input are reported, so a retention is never cut
    short by the end of the data.  Devices are made distinct per week first, so a device's
    window holds at most one row per week.
    """
    weeks = (
        counted_rows(device_country)
        .select("brand", "country", "device_id", F.date_trunc("week", folder_date()).cast("date").alias("week_start"))
        .where(F.col("week_start").isNotNull())
        .distinct()
    )
    last_day = device_country.select(F.max(folder_date()).alias("last")).first()["last"]
    later = F.lead("week_start").over(Window.partitionBy("brand", "country", "device_id").orderBy("week_start"))
    paired = weeks.select("*", later.eqNullSafe(F.date_add("week_start", 7)).alias("again"))
    if last_day is not None:
        paired = paired.where(F.date_add("week_start", 13) <= F.lit(last_day))
    counts = paired.groupBy("brand", "country", "week_start").agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if("again").alias("retained_devices"),
    )
    return counts.withColumn("retention", F.col("retained_devices") / F.col("active_devices"))


def dau_change_by_day(device_country: DataFrame) -> DataFrame:
    """Per brand, country and folder day: active devices and their change from the day before.

    Days run without gaps from a country's first active day to its brand's latest folder
    day, so a day without a counted device shows as 0 and an outage shows as a drop to 0.
    ``previous_devices`` and ``change`` are null on a country's first day; ``change_ratio``
    is ``change / previous_devices`` and null where the day before had no devices.
    ``move_rank`` orders a country's days by the size of their change, largest first (then
    by day), so the days that moved most rank 1, 2, ...

    The distinct count is the two-stage aggregation of :func:`dau_by_country`; the gap
    filling and the day-over-day window then work on one row per brand, country and day,
    whose number depends on the calendar, not on the events.
    """
    dated = device_country.withColumn("date", folder_date()).where(F.col("date").isNotNull())
    daily = (
        counted_rows(dated)
        .groupBy("brand", "country", "date")
        .agg(F.count_distinct("device_id").alias("active_devices"))
    )
    # One row per brand: the latest folder day, whether or not its rows count.  Only the
    # key columns are read for it.
    brand_last = dated.groupBy("brand").agg(F.max("date").alias("last"))
    # Each active day stands for itself and the empty days up to the next active day (or
    # to the brand's latest day), so gaps are filled without a calendar join.
    by_day = Window.partitionBy("brand", "country").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.col("last"))
    runs = daily.join(brand_last, "brand").select("brand", "country", "date", "active_devices", until.alias("until"))
    filled = runs.select(
        "brand", "country", "active_devices", F.posexplode(F.sequence("date", "until")).alias("k", "day_date")
    ).select(
        "brand",
        "country",
        F.col("day_date").alias("date"),
        F.when(F.col("k") == 0, F.col("active_devices")).otherwise(F.lit(0).cast("long")).alias("active_devices"),
    )
    lagged = filled.withColumn("previous_devices", F.lag("active_devices").over(by_day))
    change = F.col("active_devices") - F.col("previous_devices")
    changed = lagged.select(
        "*",
        change.alias("change"),
        F.when(F.col("previous_devices") > 0, change / F.col("previous_devices")).alias("change_ratio"),
    )
    by_move = Window.partitionBy("brand", "country").orderBy(F.abs("change").desc_nulls_last(), "date")
    return changed.select(
        "brand", "country", "date", "active_devices", "previous_devices", "change", "change_ratio",
        F.row_number().over(by_move).cast("int").alias("move_rank"),
    )


def monthly_churn(device_country: DataFrame) -> DataFrame:
    """Per brand, country and folder month: active devices and those not active the next month.

    Only months whose next month is over by the latest folder day of the input are reported.
    """
    dated = device_country.withColumn("date", folder_date()).where(F.col("date").isNotNull())
    months = counted_rows(dated).select("brand", "country", "device_id", F.trunc("date", "month").alias("start")).distinct()
    later = F.lead("start").over(Window.partitionBy("brand", "country", "device_id").orderBy("start"))
    last_day = dated.agg(F.max("date")).first()[0]
    paired = months.select("*", later.eqNullSafe(F.add_months("start", 1)).alias("stays"))
    complete = paired.where(F.last_day(F.add_months("start", 1)) <= F.lit(last_day).cast("date"))
    return complete.groupBy(
        "brand", "country", F.date_format("start", "yyyy").alias("year"), F.date_format("start", "MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("active_devices"), F.count_if(~F.col("stays")).alias("churned_devices"))


def audience_profile(rows: DataFrame) -> DataFrame:
    """Distinct devices per brand and country, by user type and language, by each alone, and in total.

    ``level`` names what a row is split by (``both``, ``user_type``, ``language``, ``total``).  A missing
    user type or language is a group of its own, apart from ``''``; a field that the level doesn't use is null.
    """
    market = ["brand", "country"]
    sets = [[*market, "user_type", "language"], [*market, "user_type"], [*market, "language"], market]
    by_type, by_language = (F.grouping(c) == 0 for c in ("user_type", "language"))
    level = F.when(by_type & by_language, "both").when(by_type, "user_type").when(by_language, "language").otherwise("total")
    grouped = counted_rows(rows).groupingSets([[F.col(c) for c in some] for some in sets], *(F.col(c) for c in sets[0]))
    found = grouped.agg(level.alias("level"), F.count_distinct("device_id").alias("devices"))
    return found.select(*market, "level", "user_type", "language", "devices")


def dau_revisions(rows: DataFrame) -> DataFrame:
    """Per partition and country, each arrival that raised the DAU: the count from then on and the rise.

    Input: folder keys, ``device_id``, ``country`` and ``arrived_at``.  A device counts from its first
    arrival in the partition and country, so the running total needs one row for each arrival only.
    """
    group = [*KEYS, "country"]
    first = counted_rows(rows).groupBy(*group, "device_id").agg(F.min("arrived_at").alias("arrived_at"))
    added = first.groupBy(*group, "arrived_at").agg(F.count(F.lit(1)).alias("added"))
    so_far = Window.partitionBy(*group).orderBy("arrived_at")
    return added.select(*group, "arrived_at", F.sum("added").over(so_far).alias("customer_count"), "added")
