"""Jobs over the stored mart (``mart_sales``, ``mart_customers``,
``mart_services``, ``mart_dates``): reports, checks and demand series.

Each public function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality as Q
from salesmart.operators import reports as R
from salesmart.operators import series as T
from salesmart.operators.customers import refill_calendar
from salesmart.sources.store import TableStore
from salesmart.sources.tables import read_table

SEGMENT_KEYS = ["customer_type", "service_key"]


class MartPlan:
    """Stored star schema and the series derived from it, built lazily."""

    def __init__(self, sales: DataFrame, customers: DataFrame, services: DataFrame, dates: DataFrame):
        self.sales = sales
        self.customers = customers
        self.services = services
        self.dates = dates

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "MartPlan":
        return cls(*(read_table(spark, root, t) for t in ("mart_sales", "mart_customers", "mart_services", "mart_dates")))

    @classmethod
    def from_store(cls, store: TableStore) -> "MartPlan":
        """The mart that a refresh published; fails if none was."""
        return cls(*(store.read(t) for t in ("fact_sales", "dim_customer", "dim_service", "dim_date")))

    # -- all-sales series ---------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        return T.daily_totals(self.sales, self.dates)

    @cached_property
    def filled(self) -> DataFrame:
        return T.fill_daily(self.daily, [])

    @cached_property
    def weekly(self) -> DataFrame:
        return T.add_lag(T.weekly_rollup(self.filled, []), [])

    # -- customer type and service series -----------------------------------
    @cached_property
    def segment_daily(self) -> DataFrame:
        per_customer = T.daily_totals(self.sales, self.dates, by=["customer_key", "service_key"])
        typed = per_customer.join(R.customer_types(self.customers), "customer_key", "inner")
        return T.regroup_daily(typed, SEGMENT_KEYS)

    @cached_property
    def segment_weekly(self) -> DataFrame:
        return T.weekly_features(self.segment_daily, SEGMENT_KEYS)

    @cached_property
    def segment_split(self) -> DataFrame:
        return T.chronological_split(self.segment_weekly, SEGMENT_KEYS)

    # -- one series per customer key ----------------------------------------
    @cached_property
    def customer_weekly(self) -> DataFrame:
        return T.weekly_features(T.daily_totals(self.sales, self.dates, by=["customer_key"]), ["customer_key"])


# -- reports ----------------------------------------------------------------
def monthly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, gallons, liters and money per service type."""
    m = MartPlan.from_root(spark, root)
    return R.monthly_sales_summary(m.sales, m.dates, m.services)


def sales_by_customer_type_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, gallons, money and distinct customers per customer type."""
    m = MartPlan.from_root(spark, root)
    return R.sales_by_customer_type_month(m.sales, m.dates, m.customers)


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten customer keys with the highest revenue in each year."""
    m = MartPlan.from_root(spark, root)
    return R.top_customers_by_revenue(m.sales, m.dates)


def customer_purchase_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last purchase, active days and totals of every customer key."""
    m = MartPlan.from_root(spark, root)
    return R.customer_purchase_span(m.sales, m.dates)


def approx_distinct_customers_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per Sunday-labelled week."""
    m = MartPlan.from_root(spark, root)
    return R.approx_distinct_customers_weekly(m.sales, m.dates)


def duplicate_transaction_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transaction keys stored more than once, with their extra rows."""
    sales = read_table(spark, root, "mart_sales")
    return Q.duplicate_keys(sales, "transaction_key", "date_key").select(
        "transaction_key", "rows", "extra_rows", "distinct_dates"
    )


def mart_foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys missing from the customer, service or date dimension."""
    m = MartPlan.from_root(spark, root)
    measures = ["quantity", "revenue"]
    parts = []
    for dimension, dim, key in (
        ("customer", m.customers, "customer_key"),
        ("service", m.services, "service_key"),
        ("date", m.dates, "date_key"),
    ):
        missing = Q.missing_references(m.sales, dim, key, measures)
        parts.append(
            missing.select(
                F.lit(dimension).alias("dimension"),
                F.col(key).cast("string").alias("missing_key"),
                "fact_rows",
                *measures,
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- series -----------------------------------------------------------------
def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Gallons and sales per sale date."""
    return MartPlan.from_root(spark, root).daily


def daily_demand_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Gallons and sales per day for each customer type and service."""
    return MartPlan.from_root(spark, root).segment_daily


def daily_series_filled(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free daily all-sales series with closed, open and weekend flags."""
    return MartPlan.from_root(spark, root).filled


def series_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last date, observed days and span of every segment series."""
    return T.series_bounds(MartPlan.from_root(spark, root).segment_daily, SEGMENT_KEYS)


def weekly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The gap-free daily series summed into Sunday-labelled weeks."""
    return T.weekly_rollup(MartPlan.from_root(spark, root).filled, [])


def weekly_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekly features of the all-sales series."""
    return MartPlan.from_root(spark, root).weekly


def weekly_features_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Weekly features of every customer type and service series."""
    return MartPlan.from_root(spark, root).segment_weekly


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Train and test weeks of every segment series."""
    return MartPlan.from_root(spark, root).segment_split.select(*SEGMENT_KEYS, "ds", "position", "split")


def last_observation(spark: SparkSession, root: str) -> DataFrame:
    """Latest week and its demand for every segment series."""
    return T.last_observation(MartPlan.from_root(spark, root).segment_weekly, SEGMENT_KEYS)


def future_regressors(spark: SparkSession, root: str) -> DataFrame:
    """History plus eight future weeks of every segment series."""
    return T.future_frame(MartPlan.from_root(spark, root).segment_weekly, SEGMENT_KEYS)


def naive_backtest_errors(spark: SparkSession, root: str) -> DataFrame:
    """Holdout errors per segment series when last week's demand predicts this week."""
    split = MartPlan.from_root(spark, root).segment_split
    return T.holdout_errors(split, SEGMENT_KEYS, F.col("lag_1"))


def approx_weekly_demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly gallons per segment."""
    return T.weekly_quantiles(MartPlan.from_root(spark, root).segment_weekly, SEGMENT_KEYS)


def weekday_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily gallons and share of open days per weekday."""
    return T.weekday_profile(MartPlan.from_root(spark, root).filled)




def customer_retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month, buying customer keys, first-time buyers and repeat buyers from the month before."""
    m = MartPlan.from_root(spark, root)
    return R.monthly_retention(m.sales, m.dates)


def customers_due_for_refill(spark: SparkSession, root: str) -> DataFrame:
    """When each customer is due to buy again, judged by the usual time between purchases."""
    m = MartPlan.from_root(spark, root)
    return refill_calendar(m.sales, m.dates, m.customers)
