"""Customer and date slips in a hand-typed ledger, and when customers buy again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.functions.keys import customer_key
from salesmart.functions.text import WHITE_SPACE_CLASS


def split_by_blank_type(validated: DataFrame, digits: int = preset.KEY_HEX_DIGITS) -> DataFrame:
    """Names that became two customers because their type was sometimes left blank.

    ``likely_key`` is the customer that the blank-type sales probably belong to:
    the name with its other type, if it has exactly one.
    """
    blank = F.col("customer_type") == preset.UNKNOWN_TYPE
    per_name = validated.groupBy("customer_name").agg(
        F.count_if(blank).alias("unknown_sales"),
        F.sum(F.when(blank, F.col("quantity"))).alias("unknown_quantity"),
        F.sum(F.when(blank, F.col("revenue"))).alias("unknown_revenue"),
        F.array_sort(F.collect_set(F.when(~blank, F.col("customer_type")))).alias("known_types"),
    )
    only = F.when(F.size("known_types") == 1, customer_key(F.col("customer_name"), F.try_element_at("known_types", F.lit(1)), digits))
    return per_name.filter((F.col("unknown_sales") > 0) & (F.size("known_types") > 0)).select(
        "customer_name",
        customer_key(F.col("customer_name"), F.lit(preset.UNKNOWN_TYPE), digits).alias("unknown_key"),
        "unknown_sales",
        "unknown_quantity",
        "unknown_revenue",
        "known_types",
        only.alias("likely_key"),
    )


def misdated_sales(validated: DataFrame) -> DataFrame:
    """Sales dated after their export, or a year or more before it, with the date that was probably meant.

    That is the latest date of the same day and month up to one day after the
    export (local clocks may be ahead of UTC). 29 February only exists in leap years.
    """
    exported = F.date_from_unix_date(F.floor(F.unix_seconds("exported_at") / 86400).cast("int"))
    latest = F.date_add(exported, 1)
    sold = F.col("sale_date")
    month_day = lambda d: F.month(d) * 100 + F.day(d)
    year = F.year(latest) - (month_day(sold) > month_day(latest)).cast("int")
    fourth = year - year % 4
    leap = F.when((fourth % 100 == 0) & (fourth % 400 != 0), fourth - 4).otherwise(fourth)
    likely = F.make_date(F.when(month_day(sold) == 229, leap).otherwise(year), F.month(sold), F.day(sold))
    # Exploding none or one date, rather than filtering, keeps Spark from parsing the date anew for each of its uses.
    found = F.explode(F.when(sold != likely, F.array(likely))).alias("likely_date")
    return validated.select("export_id", "row_num", "depot_code", "sale_date", found, "quantity")


def _one_slip(a: Column, b: Column) -> Column:
    """Whether two texts are equal or one inserted, removed, replaced or swapped character apart."""

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b

    return (F.levenshtein(a, b) <= 1) | ((F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped))


def similar_names(validated: DataFrame) -> DataFrame:
    """Pairs of customer names one typing slip apart that bought at the same depot, white space aside.

    Two such names always share a text: one of them, or one of them without one
    character. Joining on these texts and the depot finds every pair without
    comparing all names; the slip itself is then checked on both names.
    """
    per_depot = validated.groupBy("customer_name", "depot_code").agg(F.count(F.lit(1)).alias("sales"))
    bare = F.regexp_replace("customer_name", WHITE_SPACE_CLASS, "")
    without_one = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("bare"), F.lit(1))),
        lambda i: F.concat(F.substring(F.col("bare"), F.lit(1), i - 1), F.substring(F.col("bare"), i + 1, F.length("bare"))),
    )
    keyed = per_depot.withColumn("bare", bare).withColumn("_text", F.explode(F.array_distinct(F.array_append(without_one, F.col("bare")))))
    side = lambda s: keyed.select("depot_code", "_text", F.col("customer_name").alias(f"name_{s}"), F.col("bare").alias(f"bare_{s}"))
    near = side("a").join(side("b"), ["depot_code", "_text"]).filter("name_a < name_b").filter(_one_slip(F.col("bare_a"), F.col("bare_b")))
    pairs = near.groupBy("name_a", "name_b").agg(F.count_distinct("depot_code").alias("shared_depots"))
    totals = per_depot.groupBy("customer_name").agg(F.sum("sales").alias("sales"))
    for s in "ab":
        pairs = pairs.join(totals.select(F.col("customer_name").alias(f"name_{s}"), F.col("sales").alias(f"sales_{s}")), f"name_{s}")
    return pairs.select("name_a", "name_b", "shared_depots", "sales_a", "sales_b")


def refill_calendar(sales: DataFrame, dates: DataFrame, customers: DataFrame) -> DataFrame:
    """When each customer key is due to buy again, by the median time between its purchase days.

    Days with returns only are no purchases. Overdue days count up to the latest
    sale of all customers. Keys with a single purchase day have no rhythm yet
    and are left out.
    """
    sold = sales.join(dates.select("date_key", "sale_date"), "date_key")
    days = sold.groupBy("customer_key", "sale_date").agg(F.max("quantity").alias("most"))
    today = days.agg(F.max("sale_date")).first()[0]
    bought = days.filter("most > 0")
    before = F.lag("sale_date").over(Window.partitionBy("customer_key").orderBy("sale_date"))
    rhythm = (
        bought.withColumn("gap", F.datediff("sale_date", before))
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("purchase_days"), F.median("gap").alias("typical_gap_days"), F.max("sale_date").alias("last_date"))
        .filter("purchase_days > 1")
    )
    names = customers.groupBy("customer_key").agg(F.array_sort(F.collect_set("customer_name")).alias("customer_names"))
    due = F.date_add("last_date", F.ceil("typical_gap_days").cast("int"))
    return rhythm.join(names, "customer_key", "left").select(
        "customer_key",
        F.coalesce("customer_names", F.array().cast("array<string>")).alias("customer_names"),
        "purchase_days",
        "typical_gap_days",
        "last_date",
        due.alias("due_date"),
        F.datediff(F.lit(today).cast("date"), due).alias("days_overdue"),
    )
