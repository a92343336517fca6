"""Versioned Parquet tables that several writes replace together.

A Spark overwrite of a folder deletes the old files before the new ones are
complete, so a failed job leaves an empty table. Here every write goes to a
new version folder, ``{root}/{table}/v={run_id}``, and a commit adds one small
manifest, ``{root}/_commits/{number}.json``, naming the current version of every
table. Readers follow the manifest with the highest number. A run that fails
before its commit therefore leaves the previous tables in place, and all tables
of one run become visible at once. A manifest appears whole and never replaces
another: local folders and HDFS get a finished file renamed or linked into place,
object stores create it only if its name is free. If another run took the number
first, the commit merges with that run's tables and takes the next.
"""

from __future__ import annotations

import json
import os
import re
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"
# File systems whose rename fails if the target exists.
RENAME_KEEPS = {"hdfs", "viewfs", "abfs", "abfss"}


def new_run_id() -> str:
    """A run id that sorts by start time."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def _link(source: str, target: str) -> bool:
    """Give a local file a second name; False if that is taken."""
    try:
        os.link(source, target)
        return True
    except FileExistsError:
        return False


class TableStore:
    """Tables published under ``root`` through manifest commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._written: dict[str, list[str]] = {}

    # -- paths -------------------------------------------------------------
    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/v={run_id}"

    def _manifest_names(self) -> list[str]:
        path = self._Path(f"{self.root}/{COMMITS}")
        if not self._fs.exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(path)]
        return sorted(n for n in names if re.fullmatch(r"\d{12}\.json", n))

    def manifest(self) -> dict:
        """The newest committed manifest, or an empty one."""
        names = self._manifest_names()
        if not names:
            return {"number": 0, "run_id": None, "tables": {}, "partitioned": {}}
        stream = self._fs.open(self._Path(f"{self.root}/{COMMITS}/{names[-1]}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        manifest = json.loads("\n".join(lines))
        manifest.setdefault("partitioned", {})
        return manifest

    # -- reads -------------------------------------------------------------
    def tables(self) -> list[str]:
        m = self.manifest()
        return sorted([*m["tables"], *m["partitioned"]])

    def has(self, table: str) -> bool:
        m = self.manifest()
        return table in m["tables"] or table in m["partitioned"]

    def read(self, table: str) -> DataFrame:
        """The committed version of ``table``."""
        m = self.manifest()
        if table in m["partitioned"]:
            return self._read_partitioned(m["partitioned"][table])
        if table not in m["tables"]:
            raise KeyError(f"no committed table {table!r} under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{m['tables'][table]}")

    def _read_partitioned(self, entry: dict) -> DataFrame:
        from pyspark.sql.types import StructType

        schema = StructType.fromJson(json.loads(entry["schema"]))
        paths = [f"{self.root}/{rel}/{entry['column']}={value}" for value, rel in sorted(entry["partitions"].items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def partitions(self, table: str) -> dict[str, str]:
        """Partition value to version folder of a committed partitioned table."""
        entry = self.manifest()["partitioned"].get(table)
        return dict(entry["partitions"]) if entry else {}

    # -- writes ------------------------------------------------------------
    def write(self, table: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version of ``table`` for ``run_id``; invisible until committed.

        Returns the written version read back, so later steps of the run read
        the stored rows instead of recomputing their lineage.
        """
        path = self.version_path(table, run_id)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.setdefault(run_id, []).append(path)
        return self.spark.read.parquet(path)

    def write_partitions(self, table: str, df: DataFrame, column: str, run_id: str) -> list[str]:
        """Write ``df`` as new versions of the ``column`` partitions it holds.

        Returns the partition values written (read from the folder listing).
        Commit them with ``commit(..., partitioned=...)``.
        """
        path = self.version_path(table, run_id)
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        self._written.setdefault(run_id, []).append(path)
        prefix = f"{column}="
        names = [st.getPath().getName() for st in self._fs.listStatus(self._Path(path))]
        return sorted(n[len(prefix):] for n in names if n.startswith(prefix))

    def commit(
        self,
        run_id: str,
        tables: list[str],
        partitioned: dict[str, tuple[str, "object", list[str], list[str]]] | None = None,
    ) -> dict:
        """Make the ``run_id`` versions of ``tables`` current, all at once.

        ``partitioned`` maps a partitioned table to ``(column, schema,
        written, cleared)``: partition values written in this run now point
        at its version, and cleared values (replaced by no rows) leave the
        table. Other partitions keep their earlier versions.
        """
        while True:
            current = self.manifest()
            manifest = self._merged(current, run_id, tables, partitioned or {})
            if self._publish(manifest):
                return manifest

    def _merged(self, current: dict, run_id: str, tables: list[str], partitioned: dict) -> dict:
        """The manifest that follows ``current`` once this run's versions replace theirs."""
        merged = dict(current["tables"])
        for table in tables:
            merged[table] = f"{table}/v={run_id}"
        parts = {k: dict(v, partitions=dict(v["partitions"])) for k, v in current["partitioned"].items()}
        for table, (column, schema, written, cleared) in partitioned.items():
            entry = parts.setdefault(table, {"column": column, "partitions": {}})
            entry["schema"] = schema.json()
            entry["column"] = column
            for value in cleared:
                entry["partitions"].pop(value, None)
            for value in written:
                entry["partitions"][value] = f"{table}/v={run_id}"
        return {"number": current["number"] + 1, "run_id": run_id, "parent": current["run_id"], "tables": merged, "partitioned": parts}

    def _publish(self, manifest: dict) -> bool:
        """Put a manifest under its number; False if that is taken."""
        final = self._Path(f"{self.root}/{COMMITS}/{manifest['number']:012d}.json")
        draft = self._Path(f"{self.root}/{COMMITS}/{uuid.uuid4().hex}.draft")
        content = bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8"))
        if self._fs.getScheme() not in RENAME_KEEPS | {"file"}:
            return self._create_if_absent(final, content)
        try:
            out = self._fs.create(draft, False)
            try:
                out.write(content)
            finally:
                out.close()
            if self._fs.getScheme() == "file":
                return _link(draft.toUri().getPath(), final.toUri().getPath())
            return self._fs.rename(draft, final)
        finally:
            self._fs.delete(draft, False)

    def _create_if_absent(self, path, content: bytearray) -> bool:
        """Create a file on an object store, which shows it whole when it is closed or not at all."""
        if self._fs.exists(path):
            return False
        try:
            out = self._fs.createFile(path).recursive().overwrite(False).opt("fs.option.create.conditional.overwrite", True).build()
            try:
                out.write(content)
            finally:
                out.close()
            return True
        except Py4JJavaError:
            if self._fs.exists(path):
                return False
            raise

    def discard(self, run_id: str) -> None:
        """Remove the uncommitted version folders this object wrote for ``run_id``."""
        for path in self._written.pop(run_id, []):
            self._fs.delete(self._Path(path), True)
