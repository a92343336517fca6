"""Neighbours against brute force, and archives that read back as written. All rows are made up."""

import gzip
import hashlib

import numpy as np
import pytest

from salesmart.llm import multi_index, warc


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(1)
    points = np.concatenate((draw.normal(size=(600, 8)), np.ones((60, 8)))).astype(np.float32)
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(700, None), (701, [0.0] * 8), (702, [float("nan")] * 8), (703, [1.0, None] * 4), (704, [1.0]), (705, []), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + [(i, v, "x") for i, v in odd] + rows[:3], "vec_id long, embedding array<float>, cell string")
    found = multi_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 or vec_id = 610")).collect()
    got = {}
    for r in sorted(found, key=lambda r: r.rank):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {0, 100, 200, 300, 400, 500, 600, 610}
    hits = 0
    for query, near in got.items():
        score = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        true = [i for i in np.lexsort((np.arange(len(points)), score)) if i != query][:10]
        hits += len({i for i, _ in near} & set(true))
        assert all(s == score[i] for i, s in near)
    assert hits >= 0.9 * 80
    assert [i for i, _ in got[610]] == [*range(600, 610)]
    few = multi_index.nearest_neighbours(vectors.where("vec_id < 4"), vectors.where("vec_id = 0"))
    assert few.count() == 3 and multi_index.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_archive_round_trip(spark, workdir):
    pages = [(1, "http://a.example/x y", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "u", None), (4, "u", ""), (5, "é", "\r\n\r\nWARC/1.1" * 9000)]
    captures = warc.page_captures(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    refers = {r.page_id: r.refers_to for r in captures}
    assert refers == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    data = b"".join(warc.format_record(r.page_id, r.url, r.html.encode(), r.refers_to) for r in captures)
    packed = gzip.compress(data)
    names = {"whole": packed, "cut": packed[: len(packed) // 2], "empty": gzip.compress(b""), "junk": gzip.compress(data + b"no record\r\n")}
    for name, content in names.items():
        with open(f"{workdir}/{name}.gz", "wb") as file:
            file.write(content)
    archives = spark.createDataFrame([(f"{workdir}/{n}.gz",) for n in names], "path string")
    done = {r.source.rpartition("/")[2]: r for r in warc.normalise_archives(archives, f"{workdir}/out").collect()}
    assert (done["whole.gz"].records, done["whole.gz"].whole) == (5, True)
    assert done["cut.gz"].records < 5 and not done["cut.gz"].whole and done["empty.gz"].records == 0
    assert done["junk.gz"].records == 5 and not done["junk.gz"].whole
    for name, sound in {"whole.gz": True, "cut.gz": False, "junk.gz": False}.items():
        made = spark.createDataFrame([done[name]])
        if sound:
            assert warc.require_whole(made).count() == 1
        else:
            with pytest.raises(ValueError, match=name):
                warc.require_whole(made)
    back = {r.page_id: r for r in warc.read_pages(spark.createDataFrame([done["whole.gz"]])).collect()}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), back[page_id]
        assert row.payload_bytes == len(payload) and row.payload_digest == warc.digest_of(payload) and row.refers_to == refers[page_id]
        assert row.record_type == ("revisit" if refers[page_id] else "response")
    assert len(warc.digest_of(b"")) == 32 and hashlib.sha1(b"").hexdigest().startswith("da39")
