"""Sales reports over the star schema and the validated ledger.

All are declarative aggregates: partial aggregation runs before every
shuffle, joins are equi-joins the planner sizes at run time, and no result
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.functions.dates import week_ending_sunday
from salesmart.functions.text import normalize_text

AMBIGUOUS_TYPE = "ambiguous"


def spelling_variants(rows: DataFrame, column: str) -> DataFrame:
    """Normalised values typed in more than one raw way, with the raw spellings.

    Two aggregation levels: (normalised, raw) pairs first, then per normalised
    value. Both combine map-side, so a name typed on a tenth of all rows moves
    one row per spelling and task.
    """
    pairs = rows.select(normalize_text(F.col(column)).alias("_norm"), F.col(column).alias("_raw")).groupBy(
        "_norm", "_raw"
    ).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        pairs.groupBy("_norm")
        .agg(
            F.sort_array(F.collect_list("_raw")).alias("spellings"),
            F.count(F.lit(1)).alias("spelling_count"),
            F.sum("_rows").alias("rows"),
        )
        .filter(F.col("spelling_count") >= 2)
        .withColumnRenamed("_norm", column)
    )


def customer_types(customers: DataFrame) -> DataFrame:
    """One row per customer key with its type, ``ambiguous`` when rows disagree."""
    return customers.groupBy("customer_key").agg(
        F.when(F.count_distinct("customer_type") > 1, F.lit(AMBIGUOUS_TYPE))
        .otherwise(F.min("customer_type"))
        .alias("customer_type")
    )


def _dates(dates: DataFrame) -> DataFrame:
    return dates.select("date_key", "sale_date", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))


def _per_date(sales: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """Sales summed per ``date_key`` and ``by`` before any join (map-side)."""
    return sales.groupBy(*by, "date_key").agg(
        F.count(F.lit(1)).alias("sales"), *[F.sum(m).alias(m) for m in measures]
    )


def monthly_sales_summary(sales: DataFrame, dates: DataFrame, services: DataFrame) -> DataFrame:
    """Per year, month and service type: sales, gallons, liters and money.

    Facts are summed per (date, service key) first; only those totals are
    joined to the two dimensions, which the promises make unique per key.
    """
    measures = ["quantity", "liters_used", "revenue", "cost", "profit"]
    per = _per_date(sales, ["service_key"], measures)
    joined = per.join(_dates(dates), "date_key", "inner").join(
        services.select("service_key", "service_type"), "service_key", "inner"
    )
    return joined.groupBy("year", "month", "service_type").agg(
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum("liters_used").alias("liters"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("profit").alias("profit"),
    )


def sales_by_customer_type_month(sales: DataFrame, dates: DataFrame, customers: DataFrame) -> DataFrame:
    """Per year, month and customer type: sales, gallons, money and customers."""
    per = _per_date(sales, ["customer_key"], ["quantity", "revenue", "profit"])
    joined = per.join(_dates(dates), "date_key", "inner").join(customer_types(customers), "customer_key", "inner")
    return joined.groupBy("year", "month", "customer_type").agg(
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.count_distinct("customer_key").alias("customers"),
    )


def top_customers_by_revenue(sales: DataFrame, dates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer keys with the highest revenue in each year.

    Per-(year, key) totals are aggregated first; the ranking window then runs
    over one row per key and year, never over sales.
    """
    per = _per_date(sales, ["customer_key"], ["revenue", "quantity"])
    per_key = (
        per.join(_dates(dates), "date_key", "inner")
        .groupBy("year", "customer_key")
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales"))
    )
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("customer_key").asc())
    return (
        per_key.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("year", "rank", "customer_key", "revenue", "quantity", "sales")
    )


def customer_purchase_span(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Per customer key: first and last purchase, active days, sales and totals.

    After summing per (key, date) there is one row per active day, so active
    days are a plain count.
    """
    per = _per_date(sales, ["customer_key"], ["quantity", "revenue"])
    return (
        per.join(_dates(dates), "date_key", "inner")
        .groupBy("customer_key")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.count_distinct("sale_date").alias("purchase_days"),
            F.sum("sales").alias("sales"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
        )
    )


def approx_distinct_customers_weekly(sales: DataFrame, dates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per Sunday-labelled week: exact sales and a HyperLogLog++ count of buyers.

    ``rsd`` 0.01 keeps the estimate well inside a 5% error while each task
    carries a fixed-size sketch instead of the set of keys.
    """
    per = _per_date(sales, ["customer_key"], [])
    return (
        per.join(_dates(dates), "date_key", "inner")
        .groupBy(week_ending_sunday(F.col("sale_date")).alias("ds"))
        .agg(
            F.sum("sales").alias("sales"),
            F.approx_count_distinct("customer_key", rsd).cast("double").alias("distinct_customers"),
        )
    )


def ledger_total_mismatches(validated: DataFrame) -> DataFrame:
    """Per depot and kind, rows whose typed totals disagree with the arithmetic."""
    checks = {
        "revenue": (F.col("revenue"), F.col("quantity") * F.col("unit_price")),
        "profit": (F.col("profit"), F.col("revenue") - F.col("cost")),
    }
    kinds = [
        F.struct(F.lit(k).alias("kind"), (typed - computed).alias("diff"), (typed != computed).alias("bad"))
        for k, (typed, computed) in checks.items()
    ]
    exploded = validated.select("depot_code", F.explode(F.array(*kinds)).alias("_k")).filter("_k.bad")
    return exploded.groupBy("depot_code", F.col("_k.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_k.diff").alias("difference")
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_ledger_rows(validated: DataFrame, late_after_days: int = preset.LATE_AFTER_DAYS) -> DataFrame:
    """Per depot and delivery month, sales typed into a sheet exported late."""
    export_day = utc_date(F.col("exported_at"))
    delay = F.datediff(export_day, F.col("sale_date"))
    late = validated.withColumn("_delay", delay).filter(F.col("_delay") > late_after_days)
    return late.groupBy("depot_code", F.trunc(export_day, "month").alias("export_month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("sale_date").alias("oldest_sale_date"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def upsert_conflicts(new_fact: DataFrame, stored: DataFrame) -> DataFrame:
    """New sales whose key is already stored, and whether every stored row equals it.

    Stored rows whose key is not in the ledger are left out first. The rest
    are reduced to their distinct values per key and then
    to one row per key (row count, number of distinct value sets, one of
    them), so a key repeated many times in storage joins as one row.
    """
    cols = list(preset.FACT_COLUMNS)
    wanted = stored.join(new_fact.select("transaction_key"), "transaction_key", "left_semi")
    stored_rows = wanted.select(*[F.col(c).cast(new_fact.schema[c].dataType).alias(c) for c in cols])
    per_key = stored_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_tkey = per_key.groupBy("transaction_key").agg(
        F.sum("_n").alias("stored_rows"),
        F.count(F.lit(1)).alias("_variants"),
        F.first(F.struct(*[F.col(c) for c in cols[1:]])).alias("_one"),
    )
    joined = new_fact.join(per_tkey, "transaction_key", "inner")
    same_one = F.struct(*[F.col(c) for c in cols[1:]]) == F.col("_one")
    return joined.select(
        "transaction_key",
        F.col("stored_rows").cast("bigint").alias("stored_rows"),
        ((F.col("_variants") == 1) & same_one).alias("same_values"),
    )


def service_mix(validated: DataFrame) -> DataFrame:
    """Per depot, month and service: gallons, sales and the service's share of
    the depot's gallons that month (null when the month nets to zero).

    The share window runs over one depot-month's services, after the
    aggregation, so it holds a handful of rows whatever the ledger size.
    """
    per = validated.groupBy("depot_code", F.trunc("sale_date", "month").alias("month"), "service_type").agg(
        F.sum("quantity").alias("gallons"), F.count(F.lit(1)).alias("sales")
    )
    total = F.sum("gallons").over(Window.partitionBy("depot_code", "month"))
    return per.withColumn("gallon_share", F.try_divide(F.col("gallons").cast("double"), total.cast("double")))


def monthly_retention(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Per month: customer keys buying, how many bought for the first time,
    and how many of the previous month's buyers bought again.

    Sales collapse to one row per key and month first; the first-month and
    previous-month lookups are joins on (key, month), never windows over a
    key's whole history of sales.
    """
    active = (
        sales.groupBy("customer_key", "date_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(dates.select("date_key", "sale_date"), "date_key", "inner")
        .select("customer_key", F.trunc("sale_date", "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_key").agg(F.min("month").alias("first_month"))
    previous = active.select("customer_key", F.add_months("month", 1).alias("month"), F.lit(True).alias("_prev"))
    flagged = active.join(first, "customer_key", "inner").join(previous, ["customer_key", "month"], "left")
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("_prev").isNotNull()).alias("returning_customers"),
    )


def depot_daily(validated: DataFrame) -> DataFrame:
    """Gallons, sales and revenue of every depot and sale date."""
    return validated.groupBy("depot_code", F.col("sale_date").alias("ds")).agg(
        F.sum("quantity").alias("y"), F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue")
    )
