"""Personal data, and the words that give it away.

Patterns find addresses, card and phone numbers. A word can reveal them too: if
it hardly occurs without one of them, a reader who knows the word knows the
address. Its disclosure is measured over the whole corpus as the mutual
information of word and value against the information of the value itself, and
words above a threshold are removed with it (Sanchez and Batet, 2016). Most
values occur once, which tells nothing of the words around them, so values are
also measured together: all of a kind, and all of a mail host, network, card
issuer or block of phone numbers.

All steps are column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.files import written

LOCAL = "[A-Za-z0-9._%+-]"
HOST = "[A-Za-z0-9-]"
# What each kind looks like, in the order that ties take. Runs are matched
# without backing off, which finds the same and takes linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Only whole runs of digits with single separators, 12 to 19 long.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"\p{L}{4,}"
SPAN_BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, size - place + 1, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.substring(part(p), 1, 3).cast("int") <= 255))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _spans(text: Column, pattern: Column | str, kind: str, order: int) -> Column:
    """All matches with their places, from the lengths of the matches and of the text between them.

    Adding a span copies those before it, so spans are placed in blocks of ``SPAN_BLOCK``
    first, and whole blocks are then moved to where they start.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(found.alias("value"), F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap"))
    span_type = "struct<start:int,kind_order:int,end:int,kind:string,value:string>"
    empty, no_blocks = F.expr(f"cast(array() as array<{span_type}>)"), F.expr(f"cast(array() as array<array<{span_type}>>)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def block(matched: Column, number: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
        return F.aggregate(F.slice(matched, number * SPAN_BLOCK + 1, F.lit(SPAN_BLOCK)), start, step)

    def move(state: Column, block: Column) -> Column:
        moved = F.transform(
            block["spans"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"])
        )
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["blocks"], F.array(moved)).alias("blocks"))

    def place(matched: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(matched) - 1) / SPAN_BLOCK).cast("int")), lambda i: block(matched, i))
        return F.flatten(F.aggregate(blocks, F.struct(F.lit(0).alias("at"), no_blocks.alias("blocks")), move)["blocks"])

    # The text after the last match pairs with no value. As the one item of an array, the matches are found only once.
    matched = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    return F.when(F.size(found) > 0, F.transform(F.array(matched), place)[0]).otherwise(empty)


def _only_valid(kind: str) -> Column:
    return F.filter(f"_{kind}", lambda span: _valid(kind, span["value"]))


def find_values(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base``: all valid matches in order of their start, then of their kind.

    Each has ``start`` and ``end`` in code points (end exclusive), ``kind`` and
    ``value``. A null or empty text has none. Matches of one kind don't overlap.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kinds = [_spans(body, pattern, kind, at) for at, (kind, pattern) in enumerate(PATTERNS.items())]
    valid = [_only_valid(kind) for kind in PATTERNS]
    return (
        docs.withColumns({f"_{kind}": spans for kind, spans in zip(PATTERNS, kinds)})
        .withColumn("base", F.sort_array(F.concat(*valid)))
        .drop(*(f"_{kind}" for kind in PATTERNS))
    )


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))


def _words(lines: DataFrame, line: str = "line") -> DataFrame:
    words = F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(WORD), F.lit(0)))
    return lines.withColumn("term", F.explode(words))


def _single_value_terms(docs: DataFrame, support: int) -> DataFrame:
    """``(term, disclosure)`` of words and single values, counted by the distinct lines that hold them."""
    counted = F.xxhash64("line")
    suspect = _lines(docs).where(F.col("line").rlike("@|[0-9][ .-]?[0-9]")).select("line").distinct()
    private = find_values(suspect, "line").where(F.size("base") > 0)
    bare = F.col("line")
    for pattern in PATTERNS.values():
        bare = F.regexp_replace(bare, pattern, " ")
    held = written(
        private.select(counted.alias("key"), bare.alias("line"), F.explode(F.array_distinct(F.transform("base", lambda s: F.lower(s["value"])))).alias("value")),
        "private-lines",
    )
    values = held.groupBy("value").agg(F.count("*").alias("n_value")).where(F.col("n_value") >= support)
    both = _words(held.join(values, "value")).groupBy("value", "term", "n_value").agg(F.count("*").alias("n_both"))
    both = written(both.where(F.col("n_both") >= support), "shared-lines")
    total = _lines(docs).agg(F.approx_count_distinct(counted)).first()[0]
    everywhere = _words(_lines(docs).withColumn("key", counted)).join(both.select("term").distinct(), "term")
    counts = everywhere.groupBy("term").agg(F.approx_count_distinct("key", 0.02).alias("n_term"))
    n_term = F.greatest("n_term", "n_both")
    shared = F.log(F.col("n_both") * float(total) / (n_term * F.col("n_value")))
    return (
        both.join(counts, "term")
        .where(F.col("n_value") < total)
        .groupBy("term")
        .agg(F.max(shared / F.log(F.lit(float(total)) / F.col("n_value"))).alias("disclosure"))
    )


def _groups(span: Column) -> Column:
    """What a value has in common with others: its kind, and its mail host, network, card issuer or block of phone numbers."""
    kind, digits = span["kind"], _digits(span["value"])
    block = (
        F.when(kind == "email", F.substring_index(F.lower(span["value"]), "@", -1))
        .when(kind == "ip", F.substring_index(span["value"], ".", 3))
        .when(kind == "card", F.substring(digits, 1, 6))
        .otherwise(F.substring(digits, F.lit(1), F.length(digits) - 4))
    )
    return F.array(kind, F.concat_ws(":", kind, block))


def _value_group_terms(docs: DataFrame, support: int) -> DataFrame:
    """``(term, disclosure)`` of words and groups of values, counted by the distinct texts that hold them.

    At least ``support`` texts with different values of the group must hold
    the word, so near copies of one text are no evidence.
    """
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("key"), "text")
    repeated = written(texts.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-texts")
    total = texts.count() - (repeated.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    bare = F.col("text")
    for pattern in PATTERNS.values():
        bare = F.regexp_replace(bare, pattern, " ")
    private = find_values(texts.where(F.col("text").rlike("@|[0-9][ .-]?[0-9]"))).where(F.size("base") > 0)
    held = written(private.select("key", bare.alias("text"), "base").dropDuplicates(["key"]), "private-texts")
    member = F.transform("base", lambda s: F.transform(_groups(s), lambda g: F.struct(g.alias("group"), F.lower(s["value"]).alias("value"))))
    members = held.select("key", F.inline(F.flatten(member))).groupBy("key", "group").agg(F.hash(F.sort_array(F.collect_set("value"))).alias("values"))
    sizes = members.groupBy("group").agg(F.count("*").alias("n_group")).where(F.col("n_group") >= support)
    both = (
        _words(held.select("key", "text"), "text")
        .join(members.join(sizes, "group"), "key")
        .groupBy("group", "n_group", "term", "values")
        .agg(F.count("*").alias("n"))
        .groupBy("group", "n_group", "term")
        .agg(F.sum("n").alias("n_both"), F.count("*").alias("different"))
        .where(F.col("different") >= support)
    )
    # Each of n equal texts counts as one nth.
    weighed = texts.join(repeated, "key", "left").select("text", (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    counts = _words(weighed, "text").groupBy("term").agg(F.sum("weight").alias("n_term"))
    shared = F.log(F.col("n_both") * float(total) / (F.greatest("n_term", "n_both") * F.col("n_group")))
    return (
        both.join(counts, "term")
        .where(F.col("n_group") < total)
        .groupBy("term")
        .agg(F.max(shared / F.log(F.lit(float(total)) / F.col("n_group"))).alias("disclosure"))
    )


def disclosing_terms(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``(term, disclosure)``: words that reveal protected values of the corpus.

    ``disclosure`` is the largest mutual information of the word with a value,
    or with a group of values (see the module), as a share of the value's or
    group's own information: 1 if the word never occurs without it. Copies of
    a document don't count again. At least ``support`` different lines must
    hold the word and the value, or as many texts the word and different
    values of the group.
    """
    found = _single_value_terms(docs, support).unionByName(_value_group_terms(docs, support))
    return found.groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") >= threshold)


def find_private_spans(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``docs`` with ``base`` (see find_values) and ``spans``: the same and the occurrences of disclosing words.

    Added spans have the kind ``term`` and never touch a base span. All columns
    and rows of ``docs`` stay; a null text has no spans. Documents are told
    apart by ``doc_id``; those without one get base spans only.
    """
    terms = written(disclosing_terms(docs, threshold, support), "terms")
    found = _words(_lines(docs)).join(terms.select("term"), "term")
    held = found.groupBy("doc_id").agg(F.concat_ws("|", F.sort_array(F.collect_set("term"))).alias("_terms"))
    # Stored first, so that the planner knows its size: few documents hold such words.
    marked = find_values(docs.join(written(held, "term-documents"), "doc_id", "left"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("_terms"), F.lit(r")(?!\p{L})"))
    added = F.when(F.col("_terms").isNotNull(), _spans(F.coalesce("text", F.lit("")), pattern, "term", len(PATTERNS)))
    free = F.filter(
        F.col("_added"), lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    return (
        marked.withColumn("_added", added)
        .withColumn("spans", F.when(F.col("_added").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", free))))
        .drop("_added", "_terms")
    )


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with its kind in place of each span; overlapping spans become one."""

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def private_span_digests(docs: DataFrame) -> DataFrame:
    """Per document, how many values of each kind it holds, a digest of their places, and all spans."""
    found = find_private_spans(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(describe(F.col("base")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans")
    )
