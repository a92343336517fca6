"""Star schema: date, customer and service dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.functions.dates import calendar_parts, date_key
from salesmart.functions.keys import customer_key, service_key, transaction_key

# Rows of one export fall into ordered blocks of this many spreadsheet rows
# when sequence numbers are computed.
SEQUENCE_BLOCK_ROWS = 1 << 16
# Groups are first counted together in this many slots, to find where large ones can be.
GROUP_SLOTS = 1 << 16


def build_dim_date(validated: DataFrame) -> DataFrame:
    """One row per observed sale date with its integer key and calendar parts."""
    d = F.col("sale_date")
    parts = calendar_parts(d)
    return (
        validated.select("sale_date")
        .distinct()
        .select(
            date_key(d).alias("date_key"),
            d.alias("sale_date"),
            parts["day"].cast("int").alias("day"),
            parts["day_name"].alias("day_name"),
            parts["month"].cast("int").alias("month"),
            parts["month_name"].alias("month_name"),
            parts["year"].cast("int").alias("year"),
        )
    )


def build_dim_customer(validated: DataFrame, digits: int = preset.KEY_HEX_DIGITS) -> DataFrame:
    """One row per distinct (name, type); a name with two types is two customers.

    Distinct first, then hash: each key is computed once per customer.
    """
    return (
        validated.select("customer_name", "customer_type")
        .distinct()
        .select(
            customer_key(F.col("customer_name"), F.col("customer_type"), digits).alias("customer_key"),
            "customer_name",
            "customer_type",
        )
    )


def build_dim_service(validated: DataFrame, digits: int = preset.KEY_HEX_DIGITS) -> DataFrame:
    """One row per distinct service; inner spacing counts."""
    return (
        validated.select("service_type")
        .distinct()
        .select(service_key(F.col("service_type"), digits).alias("service_key"), "service_type")
    )


def sequence_within(
    df: DataFrame,
    keys: list[str],
    coarse_order: list[str],
    fine_order: str,
    out: str = "seq",
    block_rows: int = SEQUENCE_BLOCK_ROWS,
) -> DataFrame:
    """0-based, gap-free position of each row within its ``keys`` group.

    Rows are ordered by ``coarse_order`` then by the integer ``fine_order``,
    which must be unique among rows equal in ``keys`` and ``coarse_order``.
    A row without a value in one of these columns has no position and drops out.

    A plain ``row_number`` over ``keys`` puts a whole group into one task, and
    one walk-in customer can hold a large share of all sales. So only groups of
    up to ``block_rows`` rows are numbered like that. Larger ones, of which
    there are few, are cut into ordered blocks (``coarse_order`` plus
    ``fine_order`` divided by ``block_rows``) of at most ``block_rows`` rows.
    Their rows are numbered inside their block; block sizes are summed into
    per-block offsets by a window over the block table, which has one narrow
    row per block, and the offset is joined back on the block columns. No task
    ever holds more than one block or small group of rows.

    To find the large groups, rows are first counted by a hash of their keys,
    which takes a few numbers from each task. Only groups that share a slot with
    more than ``block_rows`` rows are then counted one by one.

    ``df`` is read several times, so it should be a stored table.
    """
    df = df.dropna(subset=[*keys, *coarse_order, fine_order])
    slot = F.pmod(F.xxhash64(*keys), F.lit(GROUP_SLOTS)).alias("_slot")
    full = df.groupBy(slot).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > block_rows).select("_slot")
    crowded = df.select(*keys, slot).join(F.broadcast(full), "_slot", "left_semi")
    large = F.broadcast(crowded.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > block_rows).select(*keys))
    whole = Window.partitionBy(*keys).orderBy(*coarse_order, fine_order)
    small = df.join(large, keys, "left_anti").withColumn(out, (F.row_number().over(whole) - 1).cast("int"))

    block_cols = [*keys, *coarse_order, "_blk"]
    d = df.join(large, keys, "left_semi").withColumn("_blk", F.floor(F.col(fine_order) / F.lit(block_rows)))
    sizes = d.groupBy(*block_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*coarse_order, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    d = d.withColumn("_lseq", F.row_number().over(Window.partitionBy(*block_cols).orderBy(fine_order)) - 1)
    blocks = d.join(offsets, block_cols, "inner").withColumn(out, (F.col("_lseq") + F.col("_off")).cast("int"))
    return small.unionByName(blocks.drop("_blk", "_lseq", "_off"))


def placed_sales(validated: DataFrame) -> DataFrame:
    """The sales that ``occurrence_index`` can number, as no part of their place in the ledger is missing."""
    return validated.dropna(subset=["sale_date", "customer_name", *preset.LEDGER_ORDER])


def occurrence_index(validated: DataFrame) -> DataFrame:
    """Number each sale within its sale date and customer name, in ledger order.

    Customer type and service are not part of the grouping, so one customer's
    sales of different services share one numbering. ``validated`` is read
    several times, so it should be a stored table.
    """
    return sequence_within(validated, ["sale_date", "customer_name"], ["exported_at", "export_id"], "row_num")


def build_fact_sales(
    sequenced: DataFrame, digits: int = preset.KEY_HEX_DIGITS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows with deterministic keys and the typed measures.

    Customer and service keys are pure functions of the normalised text, so
    they are computed in place instead of joined from the dimensions; every
    key therefore exists in its dimension by construction. ``keep`` names
    extra columns of ``sequenced`` to carry along in front.
    """
    return sequenced.select(
        *keep,
        transaction_key(F.col("sale_date"), F.col("customer_name"), F.col("service_type"), F.col("seq")).alias(
            "transaction_key"
        ),
        date_key(F.col("sale_date")).alias("date_key"),
        customer_key(F.col("customer_name"), F.col("customer_type"), digits).alias("customer_key"),
        service_key(F.col("service_type"), digits).alias("service_key"),
        "quantity",
        "liters_used",
        *preset.MONEY_FIELDS,
    )


def preview_fact(fact_with_order: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows by sale date, customer name and seq, numbered.

    ``orderBy`` followed by ``limit`` plans as a top-k per task plus a merge of
    ``n`` rows per task, not a full sort.
    """
    order = ["sale_date", "customer_name", "seq"]
    top = fact_with_order.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *preset.FACT_COLUMNS
    )
