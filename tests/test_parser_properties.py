"""Properties of the text and money parsers over generated cells."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions import normalize_text, rupiah
from salesmart.functions.text import WHITE_SPACE_CHARS

edges = st.text(alphabet=WHITE_SPACE_CHARS, max_size=3)
# Letters whose upper case lower-cases back to the same text, so that case
# alone can be tested.
words = st.text(
    alphabet=st.characters(whitelist_categories=("Lu", "Ll", "Nd"), max_codepoint=0x17F), min_size=1, max_size=12
).filter(lambda w: w.upper().lower() == w.lower())


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(edges, words, edges), min_size=1, max_size=20))
def test_normalize_ignores_edges_and_case_and_is_idempotent(spark, cells):
    rows = [(a + w + b, w) for a, w, b in cells]
    df = spark.createDataFrame(rows, "raw string, word string")
    out = df.select(
        normalize_text(F.col("raw")).alias("n"),
        normalize_text(F.col("word")).alias("w"),
        normalize_text(F.upper(F.col("raw"))).alias("u"),
    ).select("n", "w", "u", normalize_text(F.col("n")).alias("nn"))
    for r in out.collect():
        assert r.n == r.w == r.nn == r.u


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=20))
def test_rupiah_reads_thousand_separators(spark, values):
    def text(v):
        body = f"{abs(v):,}".replace(",", ".")
        return ("-" if v < 0 else "") + "Rp" + body

    df = spark.createDataFrame([(text(v), v) for v in values], "t string, v long")
    assert all(r.p == r.v for r in df.select(rupiah(F.col("t")).alias("p"), "v").collect())
