"""Ledger jobs over a folder holding ``sheet_exports`` and ``sheet_rows``.

Each public function takes ``(spark, root)`` and returns a DataFrame; the
``LedgerPlan`` class wires the operators together once so that the jobs share
one definition of every stage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.operators import customers as C
from salesmart.operators import deliveries as D
from salesmart.operators import ledger as L
from salesmart.operators import star as S
from salesmart.operators.quality import null_profile, stage_counts
from salesmart.operators.reports import depot_daily
from salesmart.session import materialize, stored
from salesmart.sources.tables import read_table


class LedgerPlan:
    """The stages of one mart refresh over landing tables, built lazily."""

    def __init__(self, exports: DataFrame, rows: DataFrame, key_digits: int = preset.KEY_HEX_DIGITS, latest_only: bool = False):
        """``latest_only`` loads just the last accepted delivery of each worksheet month."""
        self.exports = exports
        self.rows = rows
        self.key_digits = key_digits
        self.latest_only = latest_only

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kwargs) -> "LedgerPlan":
        return cls(read_table(spark, root, "sheet_exports"), read_table(spark, root, "sheet_rows"), **kwargs)

    @cached_property
    def conformed_exports(self) -> DataFrame:
        return L.conform_headers(self.exports)

    @cached_property
    def conformed(self) -> DataFrame:
        return L.conform_rows(self.rows, self.conformed_exports)

    @cached_property
    def typed(self) -> DataFrame:
        return L.type_rows(self.conformed)

    @cached_property
    def rejected(self) -> DataFrame:
        return L.rejected_exports(self.conformed_exports, L.type_rows(L.doubtful_rows(self.conformed)))

    @cached_property
    def accepted_exports(self) -> DataFrame:
        """Conformed exports that are to be loaded: those that were not quarantined."""
        accepted = self.conformed_exports.join(self.rejected.select("export_id"), "export_id", "left_anti")
        return D.latest_deliveries(accepted) if self.latest_only else accepted

    @cached_property
    def accepted(self) -> DataFrame:
        """Typed rows of the accepted exports.

        The quarantine is applied to the small exports table, so it rides on
        the conforming join rather than costing a join over the rows.
        """
        return L.type_rows(L.conform_rows(self.rows, self.accepted_exports))

    @cached_property
    def kept(self) -> DataFrame:
        return self.accepted.filter("kept")

    @cached_property
    def validated(self) -> DataFrame:
        """Validated rows, with ``exported_at`` kept for ordering."""
        return L.validated_rows(self.kept)

    @cached_property
    def stored_validated(self) -> DataFrame:
        """The validated rows, written once for steps that read them several times."""
        return stored(self.validated, "validated-ledger")

    @cached_property
    def sequenced(self) -> DataFrame:
        return S.occurrence_index(self.stored_validated)

    @cached_property
    def fact(self) -> DataFrame:
        return S.build_fact_sales(self.sequenced, self.key_digits)

    @cached_property
    def dim_date(self) -> DataFrame:
        return S.build_dim_date(self.validated)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return S.build_dim_customer(self.validated, self.key_digits)

    @cached_property
    def dim_service(self) -> DataFrame:
        return S.build_dim_service(self.validated, self.key_digits)

    def stage_counts(self, validated: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
        """Rows at each stage; the conformed, accepted and kept counts come from one pass.

        ``validated`` and the output ``tables`` are given as stored by the caller.
        """
        flagged_exports = self.conformed_exports.join(
            self.accepted_exports.select("export_id", F.lit(True).alias("_loaded")), "export_id", "left"
        )
        flags = L.conform_rows(self.rows, flagged_exports, carry=("_loaded",))
        accepted = F.col("_loaded").isNotNull()
        kept = accepted & L.is_kept(F.col("sale_date"), F.col("customer_name"))
        passes = flags.agg(
            F.count(F.lit(1)).alias("conformed"), F.count_if(accepted).alias("accepted"), F.count_if(kept).alias("kept")
        ).selectExpr("stack(3, 'conformed', conformed, 'accepted', accepted, 'kept', kept) AS (stage, rows)")
        others = {"exports": self.exports, "rejected_exports": self.rejected, "raw": self.rows, "validated": validated}
        return stage_counts(others | tables).unionByName(passes)


VALIDATED_COLUMNS = (
    "export_id",
    "row_num",
    "depot_code",
    "sale_date",
    "customer_name",
    "customer_type",
    "service_type",
    "quantity",
    "liters_used",
    *preset.MONEY_FIELDS,
)


def conform_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row of an accepted export with its ten fields by header name."""
    return LedgerPlan.from_root(spark, root).conformed


def export_header_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export: aliases used, duplicate, extra and missing headers, accepted."""
    return L.header_report(LedgerPlan.from_root(spark, root).conformed_exports)


def parse_ledger_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every conformed date cell parsed as d/m/yy, with a status."""
    t = LedgerPlan.from_root(spark, root).typed
    return t.select("export_id", "row_num", "sale_date", F.col("t_sale_date").alias("parsed_date"), "date_status").withColumnRenamed(
        "date_status", "status"
    )


def parse_ledger_money(spark: SparkSession, root: str) -> DataFrame:
    """The four rupiah cells of every conformed row as whole rupiah, junk flagged."""
    t = LedgerPlan.from_root(spark, root).typed
    return t.select("export_id", "row_num", *[F.col(f"t_{m}").alias(m) for m in preset.MONEY_FIELDS], "money_ok")


def normalize_ledger_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalised customer name, type and service of every conformed row."""
    return L.normalized_text_rows(LedgerPlan.from_root(spark, root).conformed)


def reject_bad_exports(spark: SparkSession, root: str) -> DataFrame:
    """Exports that cannot be loaded, with the reason and their bad rows."""
    return LedgerPlan.from_root(spark, root).rejected


def validated_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised, de-duplicated ledger rows of accepted exports."""
    return LedgerPlan.from_root(spark, root).validated.select(*VALIDATED_COLUMNS)


def duplicate_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows dropped as copies, each with the row it copies."""
    return L.copy_rows(LedgerPlan.from_root(spark, root).kept)


def occurrence_index(spark: SparkSession, root: str) -> DataFrame:
    """Sequence number of each sale within its date and customer name."""
    return LedgerPlan.from_root(spark, root).sequenced.select("export_id", "row_num", "sale_date", "customer_name", "seq")


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of the validated ledger."""
    return LedgerPlan.from_root(spark, root).dim_date


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension of the validated ledger."""
    return LedgerPlan.from_root(spark, root).dim_customer


def build_dim_service(spark: SparkSession, root: str) -> DataFrame:
    """Service dimension of the validated ledger."""
    return LedgerPlan.from_root(spark, root).dim_service


def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact of the validated ledger."""
    return LedgerPlan.from_root(spark, root).fact


def preview_fact(spark: SparkSession, root: str) -> DataFrame:
    """The first five fact rows in sale date, customer name and seq order."""
    p = LedgerPlan.from_root(spark, root)
    seq = p.sequenced
    with_order = S.build_fact_sales(seq, p.key_digits, keep=("sale_date", "customer_name", "seq"))
    return S.preview_fact(with_order)


def customer_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys shared by two or more customers of the ledger's dimension."""
    from salesmart.operators.quality import key_collisions

    return key_collisions(LedgerPlan.from_root(spark, root).dim_customer)


def fact_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count per fact column over kept rows of all exports, before quarantine."""
    t = LedgerPlan.from_root(spark, root).typed.filter("kept")
    sources = {
        "transaction_key": F.lit("x"),
        "date_key": F.when(F.col("date_status") == "ok", F.col("t_sale_date")),
        "customer_key": F.lit("x"),
        "service_key": F.lit("x"),
        "quantity": F.col("t_quantity"),
        "liters_used": F.col("t_liters_used"),
        **{m: F.col(f"t_{m}") for m in preset.MONEY_FIELDS},
    }
    return null_profile(t.select(*[e.alias(c) for c, e in sources.items()]), list(preset.FACT_COLUMNS))


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of one refresh at each stage, from raw rows to output tables."""
    p = LedgerPlan.from_root(spark, root)
    p.rejected = materialize(p.rejected)
    validated = p.stored_validated
    tables = {
        "dim_date": S.build_dim_date(validated),
        "dim_customer": S.build_dim_customer(validated, p.key_digits),
        "dim_service": S.build_dim_service(validated, p.key_digits),
        "fact_sales": p.fact,
    }
    return p.stage_counts(validated, tables)


def customer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Names typed in more than one way that normalise to the same name."""
    p = LedgerPlan.from_root(spark, root)
    rows = p.kept
    from salesmart.operators.reports import spelling_variants

    return spelling_variants(rows, "customer_name")



# -- series and checks from the ledger --------------------------------------
def ledger_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Gallons and sales per sale date straight from the validated ledger."""
    v = LedgerPlan.from_root(spark, root).validated
    return v.groupBy(F.col("sale_date").alias("ds")).agg(
        F.sum("quantity").alias("y"), F.count(F.lit(1)).alias("sales")
    )


def depot_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Gallons, sales and revenue per depot and sale date."""
    return depot_daily(LedgerPlan.from_root(spark, root).validated)


def depot_weekly(validated: DataFrame) -> DataFrame:
    """Weekly features of every depot, each on its own gap-free calendar."""
    from salesmart.operators.series import weekly_features

    return weekly_features(depot_daily(validated).select("depot_code", "ds", "y"), ["depot_code"])


def depot_weekly_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekly demand features for every depot from its ledger sheets."""
    return depot_weekly(LedgerPlan.from_root(spark, root).validated)


def ledger_weekly_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekly all-sales features of the ledger's own star schema.

    The fact has one row per validated row and its date key is a function of
    the sale date, so joining the fact to its date dimension and summing per
    date equals summing the validated rows per sale date; the sequence
    numbers the fact needs for its keys play no part and are not computed.
    """
    from salesmart.operators.series import weekly_features

    daily = LedgerPlan.from_root(spark, root).validated.groupBy(F.col("sale_date").alias("ds")).agg(
        F.sum("quantity").alias("y")
    )
    return weekly_features(daily, [])


def ledger_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Per depot, validated rows whose typed totals disagree with the arithmetic."""
    from salesmart.operators.reports import ledger_total_mismatches as mismatches

    return mismatches(LedgerPlan.from_root(spark, root).validated)


def late_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per depot and delivery month, sales typed into a sheet exported late."""
    from salesmart.operators.reports import late_ledger_rows as late

    return late(LedgerPlan.from_root(spark, root).validated)


def upsert_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger sales whose transaction key is already in the stored fact."""
    from salesmart.operators.reports import upsert_conflicts as conflicts

    fact = stored(LedgerPlan.from_root(spark, root).fact, "ledger-fact")
    return conflicts(fact, read_table(spark, root, "mart_sales"))


def depot_service_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per depot and month, each service's gallons, sales and share of the depot's gallons."""
    from salesmart.operators.reports import service_mix

    return service_mix(LedgerPlan.from_root(spark, root).validated)


def resent_export_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed when a worksheet month was delivered again, as typed rows with their copies before and after."""
    p = LedgerPlan.from_root(spark, root)
    return D.delivery_changes(p.rows, p.conformed_exports)


def customers_split_by_blank_type(spark: SparkSession, root: str) -> DataFrame:
    """Customers that became two because their type was sometimes left blank."""
    return C.split_by_blank_type(LedgerPlan.from_root(spark, root).validated)


def misdated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose year was probably mistyped, with the likely date."""
    return C.misdated_sales(LedgerPlan.from_root(spark, root).validated)


def possible_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of customer names one typing slip apart that bought at the same depot."""
    return C.similar_names(LedgerPlan.from_root(spark, root).validated)
