"""From worksheet exports to a typed, validated, de-duplicated ledger.

The steps, each a plain DataFrame operator:

* ``conform_headers``: per export, strip and alias its header row, find the
  position of every required header, and report what was odd about it.
* ``conform_rows``: give every sheet row of an accepted export its ten ledger
  fields by header position, as typed.
* ``type_rows``: parse dates, quantities, liters and rupiah; flag failures.
* ``rejected_exports``: quarantine whole exports with a missing header or any
  unparseable kept row.
* ``validated_rows``: kept rows of accepted exports, one per distinct sale as
  typed (copies across exports included), with typed values.
* ``copy_rows``: the rows dropped as copies, with the row each one copies.

Exports are small next to their rows; the joins between them are plain
equi-joins on ``export_id``, left to the planner (broadcast when the export
table's measured size is under the broadcast threshold, sort-merge beyond).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import preset
from salesmart.functions.dates import day_month_year_date, known_date
from salesmart.functions.money import bare_amount, bare_rupiah, decimal_number, whole_number
from salesmart.functions.text import default_blank, is_blank, normalize_text, parse_known, strip_edges
from salesmart.operators.skew import join_own_groups

ORDER_STRUCT_FIELDS = preset.LEDGER_ORDER

# How most cells are typed. Whatever matches is sure to parse: days that every
# month has, and no more digits than fit the type.
_PLAIN_AMOUNT = r"(?:(?:[Rr][Pp] *)?[0-9][0-9.,]{0,17})?"
PLAIN_CELLS: dict[str, str] = {
    "sale_date": r"(?:0?[1-9]|1[0-9]|2[0-8])/(?:0?[1-9]|1[0-2])/[0-9]{2}",
    "quantity": r"[0-9]{1,18}",
    "liters_used": r"[0-9]{1,15}(?:[.][0-9]{0,9})?",
    **{m: _PLAIN_AMOUNT for m in preset.MONEY_FIELDS},
}


def _position_col(field: str) -> str:
    return f"pos_{field}"


def conform_headers(
    exports: DataFrame,
    required: tuple[str, ...] = preset.REQUIRED_HEADERS,
    aliases: dict[str, str] = preset.HEADER_ALIASES,
    fields: tuple[str, ...] = preset.FIELD_NAMES,
) -> DataFrame:
    """Conform each export's header row and report how it went.

    Headers are stripped of edge white space (case kept) and the short forms
    are renamed. Where a name then occurs twice, the leftmost position is the
    one used. Adds ``conformed``, ``aliases_used``, ``duplicate_headers``,
    ``extra_headers``, ``missing_headers`` (in required order), ``accepted``
    and one 1-based ``pos_<field>`` per required header (0 when absent).
    """
    stripped = F.transform("headers", lambda h: F.coalesce(strip_edges(h), F.lit("")))
    alias_names = list(aliases)

    def rename(h: Column) -> Column:
        out = h
        for short, full in aliases.items():
            out = F.when(h == short, F.lit(full)).otherwise(out)
        return out

    with_conf = exports.withColumn("_stripped", stripped).withColumn("conformed", F.transform("_stripped", rename))
    conf = F.col("conformed")
    required_arr = F.array(*[F.lit(r) for r in required])
    missing = F.filter(required_arr, lambda r: ~F.array_contains(conf, r))
    positions = {_position_col(f): F.array_position(conf, F.lit(h)).cast("int") for h, f in zip(required, fields)}
    return (
        with_conf.withColumns(
            {
                "aliases_used": F.size(F.filter("_stripped", lambda h: h.isin(alias_names))).cast("int"),
                "duplicate_headers": F.array_sort(
                    F.array_distinct(F.filter(conf, lambda h: F.size(F.filter(conf, lambda x: x == h)) > 1))
                ),
                "extra_headers": F.array_sort(F.array_distinct(F.filter(conf, lambda h: ~h.isin(list(required))))),
                "missing_headers": missing,
                "accepted": F.size(missing) == 0,
                **positions,
            }
        )
        .drop("_stripped")
    )


def header_report(conformed_exports: DataFrame) -> DataFrame:
    """One row per export: aliases used, duplicate, extra and missing headers."""
    return conformed_exports.select(
        "export_id", "aliases_used", "duplicate_headers", "extra_headers", "missing_headers", "accepted"
    )


def conform_rows(
    rows: DataFrame,
    conformed_exports: DataFrame,
    fields: tuple[str, ...] = preset.FIELD_NAMES,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Ten string fields per sheet row of an accepted export, by header position.

    A cell beyond the end of the row, or a null cell, is the empty string.
    Rows of exports missing a required header yield nothing here. ``carry``
    names further export columns to pass on to every row.
    """
    exports = conformed_exports.filter("accepted").select(
        "export_id", "depot_code", "exported_at", *carry, *[_position_col(f) for f in fields]
    )
    joined = rows.select("export_id", "row_num", "cells").join(exports, "export_id", "inner")
    return joined.select(
        "export_id",
        "row_num",
        "depot_code",
        "exported_at",
        *carry,
        *[F.coalesce(F.try_element_at("cells", F.col(_position_col(f))), F.lit("")).alias(f) for f in fields],
    )


def date_status(raw: Column, parsed: Column) -> Column:
    """``blank`` for empty text, ``ok`` when it parsed, else ``bad``."""
    return F.when(strip_edges(raw) == "", F.lit("blank")).when(parsed.isNotNull(), F.lit("ok")).otherwise(F.lit("bad"))


def is_kept(df_date: Column, df_name: Column) -> Column:
    """A row is kept when its trimmed date and name are both non-empty."""
    return ~is_blank(df_date) & ~is_blank(df_name)


def add_typed_fields(rows: DataFrame) -> DataFrame:
    """Add typed values of the ten raw string fields (null where a parse fails)."""
    amounts = {f"_bare_{m}": bare_amount(F.col(m)) for m in preset.MONEY_FIELDS}
    typed = {
        "t_sale_date": day_month_year_date(F.col("sale_date")),
        "t_quantity": whole_number(F.col("quantity")),
        "t_liters_used": decimal_number(F.col("liters_used")),
    }
    for m in preset.MONEY_FIELDS:
        typed[f"t_{m}"] = bare_rupiah(F.col(f"_bare_{m}"))
    return rows.withColumns(amounts).withColumns(typed).drop(*amounts)


def add_known_fields(rows: DataFrame) -> DataFrame:
    """What ``add_typed_fields`` adds, for rows whose ten fields are known to parse.

    Their patterns need no second look, which is most of the work of parsing.
    """
    amounts = {f"_bare_{m}": bare_amount(F.col(m)) for m in preset.MONEY_FIELDS}
    typed = {
        "t_sale_date": known_date(F.col("sale_date")),
        "t_quantity": parse_known(F.col("quantity"), lambda c: c.try_cast("bigint")),
        "t_liters_used": parse_known(F.col("liters_used"), lambda c: c.try_cast("double")),
    }
    for m in preset.MONEY_FIELDS:
        bare = F.col(f"_bare_{m}")
        amount = parse_known(bare, lambda c: c.try_cast("bigint"))
        typed[f"t_{m}"] = F.when(is_blank(bare), F.lit(0).cast("bigint")).otherwise(amount)
    return rows.withColumns(amounts).withColumns(typed).drop(*amounts)


def doubtful_rows(conformed: DataFrame) -> DataFrame:
    """The conformed rows that may hold an unparseable cell.

    One pattern over all typed cells of a row clears most rows at once, so that
    only the rest need be parsed to find bad ones.
    """
    # Cells hold no more separators than the pattern allows, or the row does not match.
    line = F.concat_ws("|", *PLAIN_CELLS)
    pattern = "[|]".join(f" *{p} *" for p in PLAIN_CELLS.values())
    return conformed.filter(~line.rlike(rf"\A{pattern}\z"))


def type_rows(conformed: DataFrame) -> DataFrame:
    """Add typed values, parse flags and the kept flag to conformed rows."""
    out = add_typed_fields(conformed)
    money_ok = F.lit(True)
    for m in preset.MONEY_FIELDS:
        money_ok = money_ok & F.col(f"t_{m}").isNotNull()
    return out.withColumns(
        {
            "date_status": date_status(F.col("sale_date"), F.col("t_sale_date")),
            "money_ok": money_ok,
            "kept": is_kept(F.col("sale_date"), F.col("customer_name")),
        }
    ).withColumns(
        {
            "bad_date": F.col("date_status") != "ok",
            "bad_quantity": F.col("t_quantity").isNull(),
            "bad_liters": F.col("t_liters_used").isNull(),
            "bad_money": ~F.col("money_ok"),
        }
    )


BAD_REASONS = ("bad_date", "bad_quantity", "bad_liters", "bad_money")


def rejected_exports(conformed_exports: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per export that cannot be loaded, with its reason.

    ``missing_header`` when a required header is absent; otherwise the first
    of ``bad_date``, ``bad_quantity``, ``bad_liters``, ``bad_money`` that any
    kept row shows. Per-export flags are aggregated map-side first, so only
    one small row per export and task is shuffled. ``typed`` may leave out rows
    without a bad cell (see ``doubtful_rows``).
    """
    any_bad = F.lit(False)
    for r in BAD_REASONS:
        any_bad = any_bad | F.col(r)
    per_export = (
        typed.filter("kept")
        .withColumn("_bad", any_bad)
        .groupBy("export_id")
        .agg(
            *[F.max(F.col(r)).alias(r) for r in BAD_REASONS],
            F.count_if(F.col("_bad")).alias("bad_rows"),
            F.min(F.when(F.col("_bad"), F.col("row_num"))).alias("first_bad_row"),
        )
        .filter(F.col("bad_rows") > 0)
    )
    reason = F.lit(None).cast("string")
    for r in reversed(BAD_REASONS):
        reason = F.when(F.col(r), F.lit(r)).otherwise(reason)
    exports = conformed_exports.select("export_id", "depot_code", "accepted")
    bad_rows = per_export.join(exports, "export_id", "inner").select(
        "export_id", "depot_code", reason.alias("reason"), "bad_rows", "first_bad_row"
    )
    missing = exports.filter(~F.col("accepted")).select(
        "export_id",
        "depot_code",
        F.lit("missing_header").alias("reason"),
        F.lit(0).cast("bigint").alias("bad_rows"),
        F.lit(None).cast("int").alias("first_bad_row"),
    )
    return missing.unionByName(bad_rows)


def _ledger_order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_STRUCT_FIELDS])


def validated_rows(kept: DataFrame, fields: tuple[str, ...] = preset.FIELD_NAMES) -> DataFrame:
    """One row per distinct sale as typed, the first copy in ledger order.

    Rows equal in all ten raw field texts are copies, across exports too; the
    first by ``exported_at``, ``export_id``, ``row_num`` is kept. The group-by
    aggregates partially before its shuffle, so even a hot group of copies
    collapses map-side. It sorts its rows; a hash of the texts as first key
    decides nearly every comparison, where the texts often begin alike. Typed
    values are computed from the raw texts after the shuffle, as they depend on
    nothing else. Rows must be those of accepted exports, whose cells all parse.
    """
    firsts = kept.groupBy(F.xxhash64(*fields).alias("_hash"), *fields).agg(
        F.min(F.struct(*[F.col(c) for c in ORDER_STRUCT_FIELDS], F.col("depot_code"))).alias("_first")
    )
    typed = add_known_fields(firsts)
    text = {f: normalize_text(F.col(f)) for f in preset.TEXT_FIELDS}
    text["customer_type"] = default_blank(text["customer_type"], preset.UNKNOWN_TYPE)
    return typed.select(
        F.col("_first.export_id").alias("export_id"),
        F.col("_first.row_num").alias("row_num"),
        F.col("_first.depot_code").alias("depot_code"),
        F.col("_first.exported_at").alias("exported_at"),
        F.col("t_sale_date").alias("sale_date"),
        text["customer_name"].alias("customer_name"),
        text["customer_type"].alias("customer_type"),
        text["service_type"].alias("service_type"),
        F.col("t_quantity").alias("quantity"),
        F.col("t_liters_used").alias("liters_used"),
        *[F.col(f"t_{m}").alias(m) for m in preset.MONEY_FIELDS],
    )


def copy_rows(kept: DataFrame, fields: tuple[str, ...] = preset.FIELD_NAMES) -> DataFrame:
    """Rows dropped as copies, each with the ``export_id``/``row_num`` it copies.

    Only groups with more than one member are joined back to the rows. A large
    group of copies is spread over tasks (see ``join_own_groups``).
    """
    groups = (
        kept.groupBy(*fields)
        .agg(F.min(_ledger_order()).alias("_first"), F.count(F.lit(1)).alias("_members"))
        .filter(F.col("_members") > 1)
    )
    members = kept.select("export_id", "row_num", *fields)
    joined = join_own_groups(members, groups, list(fields), "_first", "_members", ["export_id", "row_num"])
    return joined.filter(
        (F.col("export_id") != F.col("_first.export_id")) | (F.col("row_num") != F.col("_first.row_num"))
    ).select(
        "export_id",
        "row_num",
        F.col("_first.export_id").alias("kept_export_id"),
        F.col("_first.row_num").alias("kept_row_num"),
    )


def normalized_text_rows(conformed: DataFrame) -> DataFrame:
    """Normalised name, type and service of every conformed row."""
    ctype = default_blank(normalize_text(F.col("customer_type")), preset.UNKNOWN_TYPE)
    return conformed.select(
        "export_id",
        "row_num",
        normalize_text(F.col("customer_name")).alias("customer_name"),
        ctype.alias("customer_type"),
        normalize_text(F.col("service_type")).alias("service_type"),
    )
