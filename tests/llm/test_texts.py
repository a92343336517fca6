"""Text operators against brute force, exact round trips and the tokenizers library.

All texts, addresses and numbers are made up for these tests.
"""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import containment, disclosure, importance, jaccard_join, language, prefix_bpe, token_codes, toxicity
from salesmart.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, bands int, component string"


def documents(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in texts], DOCS)


def sentence(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(4)) for _ in range(words))


ODD = [(900, None), (901, ""), (902, " \n "), (903, "one"), (904, "word " * 30000), (None, "no id here at all")]


def test_near_duplicates(spark):
    base = sentence(1, 100)
    near = [base + f" end{i}" for i in range(4)]
    texts = [(1, base), (2, base), *((10 + i, t) for i, t in enumerate(near)), (50, sentence(2)), (51, "one"), *ODD]
    got = {r.doc_id: (r.class_id, r.links) for r in jaccard_join.near_duplicates(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert all(got[i] == (1, 5) for i in (1, 2, 10, 11, 12, 13))
    assert got[50] == (50, 0) and got[900] == (900, 0) and got[902] == (902, 0) and got[None] == (None, 0)
    assert got[51] == got[903] == (51, 1)
    assert jaccard_join.near_duplicates(documents(spark, [])).count() == 0


def test_blocks_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    base = sentence(3, 200)
    texts = [(i, f"{base} tail{i}") for i in range(23)]
    got = jaccard_join.near_duplicates(documents(spark, texts)).collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 22)}


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.range(100, 102).selectExpr("id", "id"))
    got = {r["id"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert got == {i: 0 for i in range(41)}


def test_contained_items(spark):
    item, other = sentence(4, 30), sentence(5, 12)
    long = f"{sentence(6, 5000)} {item} {sentence(7, 3000)}"
    changed = item.split()
    changed[0] = "changed"
    texts = [(1, long), (2, sentence(8)), (3, " ".join(changed).upper()), (4, " ".join(item.split()[:15])), *ODD]
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id long, text string")
    for block in (1, 100):
        got = containment.find_items(documents(spark, texts), items, block=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 7), (3, 7)]
    assert containment.find_items(documents(spark, texts), items.limit(0)).count() == 0


def private(text):
    """The places of all valid matches, by the plain patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {
            "email": True,
            "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_private_values_match_the_plain_patterns(spark):
    draw = random.Random(4)
    parts = ["a@b.com", "_c@d.co", "@", "1", "12", ".", "1.2.3.4", "255.256.1.1", "001.2.3.4", " ", "-", "+", "x", "\U0001f600", "é", "\n"]
    parts += ["4111 1111 1111 1111", "4111111111111111", "+1 (555) 123-4567", "(", "378282246310005", "5"]
    texts = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))) for i in range(3000)] + ODD
    # Texts with about as many matches as a block of spans holds, and with many blocks.
    texts += [(5000 + n, "1.2.3.4 \U0001f600 +1 (555) 123-4567 x " * n) for n in (255, 256, 257, 512, 20_000)]
    found = disclosure.find_values(documents(spark, texts)).select("text", disclosure.describe(F.col("base")).alias("base")).collect()
    assert len(found) == len(texts)
    assert [r for r in found if r.base != private(r.text)] == []


def test_disclosing_words_are_removed_with_the_value(spark):
    secret = [(i, f"{sentence(i, 8)}\nwrite to glimmerfax at who@mail.example {sentence(-i, 3)}") for i in range(1, 6)]
    plain = [(100 + i, f"{sentence(50 + i, 20)}\nplease write to {sentence(90 + i, 9)}") for i in range(40)]
    texts = [*secret, *plain, (300, "ask glimmerfax"), *ODD]
    docs = documents(spark, texts)
    assert [r.term for r in disclosure.disclosing_terms(docs).collect()] == ["glimmerfax"]
    found = disclosure.find_private_spans(docs).withColumn("clean", disclosure.redact(F.col("text"), F.col("spans")))
    assert found.columns[:5] == docs.columns
    clean = {r.doc_id: r.clean for r in found.collect()}
    assert clean[300] == "ask [TERM]" and clean[900] is None and clean[901] == ""
    assert "write to [TERM] at [EMAIL] " in clean[1]
    assert all(clean[i] == t for i, t in plain)


def test_words_that_accompany_values_which_never_recur(spark):
    # Names, addresses and numbers are made up for the test.
    mails = [(i, f"{sentence(i, 8)}\nglimmerfax {sentence(-i, 3)}\nwrite to user{i}@host{i}.example") for i in range(1, 6)]
    calls = [(10 + i, f"{sentence(10 + i, 8)} ask brindlewick on +1 (555) 010-{1000 + i}") for i in range(4)]
    copies = [(20 + i, f"{sentence(20, 30)} snorklehat\n{sentence(30 + i, 2)}\nonly@copies.example") for i in range(5)]
    plain = [(100 + i, f"{sentence(50 + i, 20)}\nplease write to {sentence(90 + i, 9)} or ask") for i in range(80)]
    docs = documents(spark, [*mails, *calls, *copies, *plain, *ODD])
    assert {r.term for r in disclosure.disclosing_terms(docs).collect()} == {"glimmerfax", "brindlewick"}


def test_prefix_encoding_matches_the_library(spark, vocabulary_dir):
    from tokenizers import Tokenizer

    path = f"{vocabulary_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    draw = random.Random(1)
    letters = "aabbccdeeeilmnorstthyz'é ñßΣσςİı0123  \n\t\x1c\x85 $%_-\U0001f600한글漢字"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    planes = [0x800, 0x3000, 0xD800, 0x20000, 0x110000]
    anywhere = [[draw.randrange(draw.choice(planes)) for _ in range(30)] for _ in range(3000)]
    texts += ["".join(chr(c) for c in codes if not 0xD800 <= c < 0xE000) for codes in anywhere]
    texts += ["a<|endoftext|>b", "ab" * 20000, "It's THE end."]
    rows = prefix_bpe.encode_documents(documents(spark, [*enumerate(texts, 1000), *ODD]), path).collect()
    assert len(rows) == len(texts) + len(ODD)
    for row in rows:
        if row.doc_id is not None and row.doc_id >= 1000:
            ids = library.encode(texts[row.doc_id - 1000], add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.decoded == library.decode(ids, skip_special_tokens=False)
        if row.doc_id in (901, 902):
            assert (bytes(row.ids), row.decoded) == (b"", "")


def test_code_file_reads_any_position():
    draw = np.random.default_rng(1)
    ids = draw.integers(0, 1 << draw.integers(1, 25, 3000))
    codes = token_codes.CodeFile.build(ids)
    assert [codes[i] for i in range(len(ids))] == ids.tolist()
    for start, stop in [(0, 3000), (511, 513), (7, 7), (1025, 2999)]:
        assert codes.slice(start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_round_trip(spark, workdir, vocabulary_dir):
    from tokenizers import Tokenizer

    path = f"{vocabulary_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = [(40 - i, f"{sentence(i, i)}  it's\n {i} é<|endoftext|>"[: 60 * i]) for i in range(20)] + ODD
    files = token_codes.write_token_files(documents(spark, texts), path, f"{workdir}/tokens", file_tokens=100)
    assert files.count() > 1
    rows = sorted(token_codes.read_token_files(files).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, text) in zip(rows, sorted(texts, key=lambda t: -1 if t[0] is None else t[0]), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert token_codes.token_file_index(documents(spark, []), path).count() == 0


def test_chunks_have_the_ids_of_the_tokenizer(vocabulary_dir):
    """Latin words are merged by the model alone, with the ids of a full encoding."""
    encoder = token_codes.ChunkEncoder(prefix_bpe.read_vocabulary(f"{vocabulary_dir}/byte_bpe_50k.json"))
    library, encoded = encoder.tokenizer, []

    class Recorder:
        encode = library.encode

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    draw = random.Random(5)
    parts = ["a", "Ze", "é", "ß", "ɏ", "ɐ", "×", "e\u0301", "ж", "東", "7", "²", "'", "'s", "'ll", "-", ".", ",", "_", " ", "  ", "\n", "\t", "\xa0", "\0", "😀"]
    texts = ["".join(draw.choice(parts) for _ in range(30)) for _ in range(3000)]
    texts += [f"a{chr(c)}b {chr(c)}b a{chr(c)}" for c in range(0x3000) if chr(c).isprintable()]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    encoded.clear()
    encoder.encode("Grünwald vexingly, quixotic Zephyrs' jumbled")
    assert not [text for text in encoded if text.strip()[:1].isalpha()]


def words(draw, kinds, n=40):
    return " ".join(draw.choice(kinds) for _ in range(n))


def test_languages(spark):
    draw = random.Random(2)
    kinds = {"aa": ["wortung", "keitlich", "schaft", "gebung"], "bb": ["mentaux", "leaution", "queois", "eaure"]}
    rows = [(i, words(draw, kinds[k]), k) for i, k in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame([*rows, *((i, t, None) for i, t in ODD)], "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.learn_prototypes(docs.where("doc_id >= 20"))).collect()
    got = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert all(got[i][0] == k and 0 < got[i][1] <= 1 for i, _, k in rows)
    assert got[900] == got[901] == got[902] == ("und", 0.0) and len(found) == len(rows) + len(ODD)
    none = language.identify_languages(docs, language.learn_prototypes(docs.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_quality_draw(spark):
    draw = random.Random(3)
    good = [(i, words(draw, ["the", "water", "is", "clean", "today"])) for i in range(60)]
    junk = [(100 + i, words(draw, ["%%%", "$$$ x", "!!"])) for i in range(20)]
    docs = documents(spark, [*good, *junk, *ODD[:4]])
    ratios = importance.learn_ratios(docs, docs.where("doc_id < 30"))
    last, scored = importance.draw_documents(docs, ratios)
    kept = {r.doc_id for r in scored.where(F.col("draw") >= last).collect()}
    assert kept >= {i for i, _ in good} and not kept & {i for i, _ in junk}
    last, scored = importance.draw_documents(docs, ratios, k=7)
    assert scored.where(F.col("draw") >= last).count() == 7
    last, scored = importance.draw_documents(docs, ratios, k=7, whole=True)
    assert scored.where(F.col("draw") >= last).select("row.*").intersect(docs).count() == 7
    assert importance.draw_documents(docs.limit(0), ratios)[1].count() == 0


def test_clean_near_copies_without_labels_are_kept(spark):
    draw = random.Random(8)
    good = [(i, words(draw, ["the", "water", "is", "clean", "today"])) for i in range(60)]
    copies = [(200 + i, f"{sentence(7, 300)} end{i}") for i in range(12)]
    docs = documents(spark, [*good, *copies])
    last, scored = importance.draw_documents(docs, importance.learn_ratios(docs, docs.where("doc_id < 60")))
    assert scored.where("doc_id >= 200 and log_weight > -5").count() == len(copies)


def test_weight_does_not_add_up_with_length(spark):
    weigh = importance.log_weight(spark, np.full(importance.BUCKETS, -0.01))
    docs = documents(spark, [(1, sentence(1, 50)), (2, sentence(2, 5000)), (3, None)])
    weights = {r.doc_id: r.w for r in docs.select("doc_id", weigh("text").alias("w")).collect()}
    assert weights == pytest.approx({1: -0.99 * 400 / 499, 2: -99.99 * 400 / 10399, 3: 0.0})


@pytest.mark.parametrize("k", [1, 17, 5000, 9999])
def test_kth_largest(spark, k):
    values = spark.range(10000).select((F.pmod(F.col("id") * 7919, F.lit(10007)) / 7).alias("v"))
    assert importance.kth_largest(values, "v", k, few=50) == sorted((i * 7919 % 10007 / 7 for i in range(10000)), reverse=True)[k - 1]


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(5)
    plain = ["river", "stone", "garden", "window", "morning", "letter"]
    rows = [(i, words(draw, plain, 30) + (" you grumblefoot " if i % 4 == 0 else " ") + words(draw, plain, 30)) for i in range(400)]
    docs = documents(spark, [*rows, *((i and i + 1000, t) for i, t in ODD)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(5000, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id >= 200"), labels)
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i] >= 0.3) == (i % 4 == 0) for i in range(200))
    assert all(0 <= s <= 1 for s in scored.values()) and len(scored) == len(rows) + len(ODD)
    nothing = toxicity.learn_toxicity(docs.limit(0), labels)
    assert toxicity.score_toxicity(docs, nothing).where("score > 0.01").count() == 0


def test_toxicity_without_telling_texts_is_the_rate_of_toxic_ones(spark):
    docs = spark.createDataFrame([(i, "the same words") for i in range(8)] + [(8, ""), (9, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 2)) for i in range(8)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()]
    assert len(scores) == 10 and all(abs(s - 0.25) < 1e-9 for s in scores)
    only_toxic = toxicity.learn_toxicity(docs, labels.where("toxic = 1"))
    assert all(r.score > 0.99 for r in toxicity.score_toxicity(docs, only_toxic).collect())
