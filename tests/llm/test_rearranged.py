"""Token alignment, infilling and sharding against plain versions. All texts are made up."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import infill, sharding, token_alignment

TEXTS = [
    None,
    "",
    " ",
    "x",
    "The cat sat.  The cat  ran away\n\n",
    "naïve café — 東京 \U0001f600\U0001f600 ünïcode" * 9,
    "already <P>marked<M>",
    "a ▁ mark of pieces",
    "<|endoftext|> is plain <s>text</s> }\r\n",
    "a" * 40_000,
    "deep" + "\n" * 20_000 + "b" + " " * 20_000,
    *["The same words again, again and again"] * 300,
    *[f"row {i} of {'many ' * (i % 17)}" for i in range(300)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "no id", "x", 1), rows[4], rows[4]], "doc_id long, text string, shard string, n int").repartition(5)


def test_infilled_documents(docs):
    done = infill.rearrange(docs).withColumn("back", infill.restored(F.col("form"), F.col("output"))).collect()
    assert len(done) == len(TEXTS) + 3 and {r.form for r in done} == {"plain", "psm", "spm"}
    for r in done:
        text = (TEXTS[r.doc_id] if r.doc_id is not None else "no id") or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        key = sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(key[i : i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        parts = ["".join(p) for p in (units[:first], units[first:second], units[second:])]
        assert r.n == len(units) and r.back == text
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
        else:
            psm, spm = "<P>{0}<S>{2}<M>{1}", "<S>{2}<P>{0}<M>{1}"
            assert r.output == (spm if h[3] % 100 < 20 else psm).format(*parts)
            assert (r.prefix_chars, r.middle_chars) == (len(parts[0]), len(parts[1]))


def test_character_index():
    text = "aé東\U0001f600b" * 5
    index = infill.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    offsets = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == offsets).all() and (index.to_chars(offsets) == chars).all()


def test_shards(docs, workdir):
    out = sharding.write_shards(docs, f"{workdir}/shards", 4, 64).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter((r.doc_id, r.text) for r in docs.collect())
    where = {}
    for r in out:
        where.setdefault(r.text or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in where.values())
    for shard in range(4):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.write_shards(docs.limit(0), f"{workdir}/none").count() == 0


def test_differencing_balances_better_than_greedy():
    draw = np.random.default_rng(3)
    sizes = np.sort((draw.pareto(1.5, 3000) * 1000).astype(int) + 1)[::-1].tolist()
    sums, greedy = [0] * 8, [0] * 8
    for size, shard in zip(sizes, sharding.difference(sizes, 8)):
        sums[shard] += size
        greedy[greedy.index(min(greedy))] += size
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) <= max(greedy) - min(greedy)
    assert sharding.difference([9, 7, 6, 5, 5], 2).count(0) in (2, 3) and sharding.difference([], 3) == []


def test_aligned_tokens(docs, vocabulary_dir):
    import sentencepiece
    from tokenizers import Tokenizer

    files = f"{vocabulary_dir}/byte_bpe_50k.json", f"{vocabulary_dir}/piece_bpe_32k.model"
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    pair = token_alignment.TokenPair(*token_alignment.read_token_pair(*files)[0])
    groups, linked, counts = {}, {}, Counter()
    rows = token_alignment.alignment_report(docs, *files).collect()
    for r in rows:
        text = (TEXTS[r.doc_id] if r.doc_id is not None else "no id") or ""
        sides = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        if not text or "▁" in text:
            groups[r.doc_id], linked[r.doc_id] = "", []
            continue
        ends = [np.cumsum([len(t[i]) for i in ids]) for ids, t in zip(sides, (pair.bytes_a, pair.bytes_b))]
        cuts = [np.flatnonzero(np.isin(e, o)) + 1 for e, o in (ends, ends[::-1])]
        parts = [[",".join(map(str, p)) for p in np.split(ids, c[:-1])] for ids, c in zip(sides, cuts)]
        groups[r.doc_id] = ";".join(map("|".join, zip(*parts)))
        linked[r.doc_id] = [(sides[0][i - 1], sides[1][j - 1]) for i, j in zip(*cuts)]
        counts.update(linked[r.doc_id])
    most = {}
    for (_, second), n in counts.items():
        most[second] = max(n, most.get(second, 0))
    for r in rows:
        links, text = linked[r.doc_id], groups[r.doc_id]
        assert r.groups_sha256 == (sha256(text.encode()).hexdigest() if text else "")
        assert (r.n_groups, r.n_links) == (len(links), len(links)) and r.n_a + r.n_b == len(re.findall(r"\d+", text))
        assert r.count_sum == sum(counts[x] for x in links) and r.n_best == sum(counts[x] == most[x[1]] for x in links)
    assert token_alignment.alignment_report(docs.limit(0), *files).count() == 0
