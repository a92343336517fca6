"""Commits survive stopped writers, parallel runs and any run id."""

import json

import pytest

from salesmart.sources.store import COMMITS, TableStore


def values(store, table="t"):
    return sorted(r[0] for r in store.read(table).collect())


def commit(spark, store, run_id, n, table="t"):
    store.write(table, spark.range(n), run_id)
    store.commit(run_id, [table])


def test_half_written_manifest_is_ignored(spark, workdir):
    store = TableStore(spark, workdir)
    commit(spark, store, "b", 2)
    # What a writer leaves that stopped before its rename.
    with open(f"{workdir}/{COMMITS}/0123.draft", "w") as f:
        f.write('{"tab')
    assert values(store) == [0, 1]
    commit(spark, store, "a", 3)
    assert values(store) == [0, 1, 2]


def test_last_commit_wins_whatever_its_run_id(spark, workdir):
    store = TableStore(spark, workdir)
    store.write("t", spark.range(1), "20200101-early")
    commit(spark, store, "nightly-1", 2)
    store.commit("20200101-early", ["t"])
    assert values(store) == [0]


def test_taken_number_merges_both_runs(spark, workdir, monkeypatch):
    first, second = TableStore(spark, workdir), TableStore(spark, workdir)
    first.write("a", spark.range(1), "r1")
    stale = first.manifest()
    commit(spark, second, "r2", 2, "b")
    fresh = first.manifest
    answers = iter([stale])
    monkeypatch.setattr(first, "manifest", lambda: next(answers, None) or fresh())
    first.commit("r1", ["a"])
    assert values(second, "a") == [0] and values(second, "b") == [0, 1]


def test_failed_manifest_write_keeps_the_previous_tables(spark, workdir, monkeypatch):
    store = TableStore(spark, workdir)
    commit(spark, store, "r1", 1)
    store.write("t", spark.range(5), "r2")

    def fail(manifest):
        raise OSError("no space")

    monkeypatch.setattr(store, "_publish", fail)
    with pytest.raises(OSError):
        store.commit("r2", ["t"])
    assert values(TableStore(spark, workdir)) == [0]


@pytest.mark.parametrize("object_store", [False, True])
def test_commits_at_once_lose_no_table(spark, workdir, monkeypatch, object_store):
    from concurrent.futures import ThreadPoolExecutor

    stores = [TableStore(spark, workdir) for _ in range(8)]
    if object_store:
        monkeypatch.setattr(TableStore, "_publish", lambda self, m: self._create_if_absent(self._Path(f"{self.root}/_commits/{m['number']:012d}.json"), bytearray(json.dumps(m).encode())))
        # Local files have no conditional creation, so these commits follow each other.
        stores = stores[:1] * 8
    with ThreadPoolExecutor(1 if object_store else 8) as pool:
        list(pool.map(lambda i: stores[i].commit(f"run{i}", [f"table{i}"]), range(8)))
    manifest = stores[0].manifest()
    assert manifest["number"] == 8 and manifest["tables"] == {f"table{i}": f"table{i}/v=run{i}" for i in range(8)}
    assert not stores[0]._create_if_absent(stores[0]._Path(f"{workdir}/_commits/000000000008.json"), bytearray(b"{}"))
