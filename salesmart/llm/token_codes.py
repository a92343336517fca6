"""Token ids in directly addressable code files.

Each id is cut into 8-bit chunks, lowest first. Level 0 holds the first chunk
of every id, level 1 the second chunk of those ids that have one, and so on. A
bitmap beside each level marks the ids that continue, and a directory of
running counts turns a bit's position into a place on the next level. Any token
can so be read on its own, without decoding its neighbours (Brisaboa, Ladra
and Navarro, 2013).
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.llm.batches import map_columns
from salesmart.llm.files import create, open_random, unique_name, written
from salesmart.llm.prefix_bpe import SPACE, byte_characters, read_vocabulary
from salesmart.session import fresh_dir

MAGIC = b"DACTOK01"
SPAN = 512  # bits for each entry of a rank directory
FILE_TOKENS = 4 << 20
KEPT_CHUNKS = 600_000
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"  # letters in all versions of Unicode


class CodeFile:
    """A sequence of ids, readable at any position."""

    def __init__(self, levels: list[np.ndarray], bitmaps: list[np.ndarray], ranks: list[np.ndarray]):
        self.levels, self.bitmaps, self.ranks = levels, bitmaps, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> "CodeFile":
        levels, bitmaps, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while True:
            levels.append((rest & 0xFF).astype(np.uint8))
            more = rest > 0xFF
            bitmaps.append(np.packbits(more, bitorder="little"))
            counts = np.add.reduceat(more, np.arange(0, len(more), SPAN), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
            ranks.append(np.concatenate(([0], np.cumsum(counts))))
            rest = rest[more] >> 8
            if not len(rest):
                return cls(levels, bitmaps, ranks)

    def __len__(self) -> int:
        return len(self.levels[0])

    def __getitem__(self, at: int) -> int:
        """The id at one position."""
        value = 0
        for depth, (level, bits, ranks) in enumerate(zip(self.levels, self.bitmaps, self.ranks)):
            value |= int(level[at]) << 8 * depth
            if not bits[at >> 3] >> (at & 7) & 1:
                break
            span = at // SPAN
            between = np.unpackbits(bits[span * SPAN // 8 : (at >> 3) + 1], bitorder="little")[: at - span * SPAN]
            at = int(ranks[span]) + int(between.sum())
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only that stretch of each level is read."""
        out = np.zeros(stop - start, np.uint32)
        places = np.arange(stop - start)
        for depth, (level, bits, ranks) in enumerate(zip(self.levels, self.bitmaps, self.ranks)):
            if start >= stop:
                break
            out[places] |= level[start:stop].astype(np.uint32) << np.uint32(8 * depth)
            span = start // SPAN
            marks = np.unpackbits(bits[span * SPAN // 8 : (stop + 7) >> 3], bitorder="little")
            skip = start - span * SPAN
            more = marks[skip : skip + stop - start].astype(bool)
            places = places[more]
            start = int(ranks[span]) + int(marks[:skip].sum())
            stop = start + int(more.sum())
        return out


def write_codes(uri: str, doc_ids: np.ndarray, nulls: int, ends: np.ndarray, ids: np.ndarray) -> None:
    """Write one file: the documents' ids and ends, then the levels with their bitmaps and directories.

    The first ``nulls`` documents have no id.
    """
    codes = CodeFile.build(ids)
    parts = [doc_ids.astype("<i8"), ends.astype("<i8")]
    for level, bits, ranks in zip(codes.levels, codes.bitmaps, codes.ranks):
        parts += [level, bits, ranks.astype("<i8")]
    with create(uri) as file:
        file.write(MAGIC + np.array([len(doc_ids), nulls, len(codes.levels), *(len(p) for p in parts[2::3])], "<i8").tobytes())
        for part in parts:
            file.write(part.tobytes())


def read_codes(uri: str) -> tuple[list[int | None], np.ndarray, CodeFile]:
    """A file's document ids, the position where each document ends, and its codes."""
    with open_random(uri) as file:
        data = file.read()
    if data[:8] != MAGIC:
        raise ValueError(f"not a token code file: {uri}")
    docs, nulls, depth = np.frombuffer(data, "<i8", 3, 8)
    sizes = np.frombuffer(data, "<i8", depth, 32)
    at = 32 + 8 * int(depth)

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    doc_ids, ends = take("<i8", docs), take("<i8", docs)
    levels, bitmaps, ranks = [], [], []
    for size in map(int, sizes):
        levels.append(take("u1", size))
        bitmaps.append(take("u1", (size + 7) // 8))
        ranks.append(take("<i8", (size + SPAN - 1) // SPAN + 1))
    return [None] * int(nulls) + doc_ids[nulls:].tolist(), ends, CodeFile(levels, bitmaps, ranks)


class ChunkEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct run between white space once.

    The tokenizer splits texts at white space before it merges bytes, so the
    ids of a text are those of its runs in order. Latin letters at the start of
    a run are a word of their own, which the tokenizer's model merges directly:
    that takes half the time of a full encoding. A text that holds the string
    of a special token goes to the tokenizer whole.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.chunk = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?=[{SPACE}]|$(?!\\n))|[{SPACE}]+")
        # What follows the word is cut the same without it, unless letters or marks of other scripts continue it.
        self.word = re.compile(f"(?: ?[{LATIN}]++(?![^\\x00-\\x7f]))?")
        self.byte_names = byte_characters()
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}

    def _merge_word(self, word: str) -> bytes:
        ids = [token.id for token in self.merge(word.encode().decode("latin-1").translate(self.byte_names))]
        return pack(f"<{len(ids)}I", *ids)

    def _learn(self, chunks: set[str]) -> None:
        """Add runs to the known ones."""
        known = self.known
        cuts = [(chunk, self.word.match(chunk).end()) for chunk in chunks]
        rests = list({rest for chunk, at in cuts if (rest := chunk[at:]) and rest not in known})
        for rest, found in zip(rests, self.tokenizer.encode_batch_fast(rests, add_special_tokens=False)):
            ids = found.ids
            known[rest] = pack(f"<{len(ids)}I", *ids)
        for chunk, at in cuts:
            if at == len(chunk):
                known[chunk] = self._merge_word(chunk)
            elif at:
                word = chunk[:at]
                known[chunk] = (known.get(word) or self._merge_word(word)) + known[chunk[at:]]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        chunks = self.chunk.findall(text)
        codes = list(map(self.known.get, chunks))
        if None in codes:
            if len(self.known) > KEPT_CHUNKS:
                # Frequent runs are seen early, so the later half goes.
                for chunk in [*self.known][KEPT_CHUNKS // 2 :]:
                    del self.known[chunk]
                codes = list(map(self.known.get, chunks))
            self._learn({c for c, code in zip(chunks, codes) if code is None})
            codes = [code or self.known[chunk] for chunk, code in zip(chunks, codes)]
        return b"".join(codes)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> ChunkEncoder:
    return ChunkEncoder(vocabulary)


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, end_id: int = 0, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all documents into files under ``folder``, in ascending doc_id order over all files.

    Each document's ids are followed by ``end_id``; a null or empty text is
    just that. Documents without an id come first, and rows that repeat an id
    follow each other. Returns the files, in order: ``path``, ``first`` (ids of
    all files before it), ``docs`` and ``tokens``. A task holds one file's ids
    at a time; a file ends with the document that brings it to ``file_tokens``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.uint32(end_id).tobytes()

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        encoder, part = _encoder(shared.value), TaskContext.get().partitionId()
        number, doc_ids, ids, count = 0, [], [], 0

        def save() -> tuple:
            path = f"{folder}/{unique_name(f'tokens-{part:06d}-{number:04d}', '.dac')}"
            named = np.array([d or 0 for d in doc_ids], np.int64)
            ends = np.cumsum([len(x) // 4 for x in ids])
            write_codes(path, named, sum(d is None for d in doc_ids), ends, np.frombuffer(b"".join(ids), "<u4"))
            return part, number, path, len(doc_ids), int(ends[-1])

        for doc_id, text in source:
            code = encoder.encode(text or "") + end
            doc_ids.append(doc_id)
            ids.append(code)
            count += len(code) // 4
            if count >= file_tokens:
                yield save()
                number, doc_ids, ids, count = number + 1, [], [], 0
        if doc_ids:
            yield save()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(map_columns(ordered, ["doc_id", "text"], run, "part int, number int, path string, docs long, tokens long"), "token-files")
    # The ids before each task's first file: one number for each task.
    totals = {r["part"]: r["tokens"] for r in files.groupBy("part").agg(F.sum("tokens").alias("tokens")).collect()}
    before, rows = 0, []
    for part in sorted(totals):
        rows.append((part, before))
        before += totals[part]
    starts = docs.sparkSession.createDataFrame(rows, "part int, before long")
    earlier = W.partitionBy("part").orderBy("number").rowsBetween(W.unboundedPreceding, -1)
    return files.join(starts, "part").select(
        "path", (F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).alias("first"), "docs", "tokens"
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from its file.

    ``start`` counts the ids of all documents before it.
    """

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        for path, first in source:
            doc_ids, ends, codes = read_codes(path)
            start, ids = 0, codes.slice(0, len(codes)).astype("<u4")
            for doc_id, stop in zip(doc_ids, ends.tolist()):
                yield doc_id, first + start, stop - start, zlib.crc32(ids[start:stop])
                start = stop

    spread = files.repartition(max(1, files.count()))
    return map_columns(spread, ["path", "first"], run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Write the documents' token files to the shared work folder and list what they hold."""
    files = write_token_files(docs, vocabulary_path, fresh_dir(docs.sparkSession, "tokens"))
    return read_token_files(files)
