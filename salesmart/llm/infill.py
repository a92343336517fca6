"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix between whole words, and the middle
moves to the end behind marks (Bavarian et al., 2022). All cutting is done on
UTF-8 bytes. Characters of one byte need no bookkeeping: an index records only
the others, so offsets convert between bytes and characters by one binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import map_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class CharacterIndex:
    """Converts between byte and character offsets of a UTF-8 text.

    Holds an entry for each character of several bytes: its offset in bytes and
    in characters, and the bytes beyond one for each character up to it.
    """

    def __init__(self, data: np.ndarray):
        self.byte_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte_at]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.char_at = self.byte_at - self.excess[:-1]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - self.excess[np.searchsorted(self.byte_at, offsets)]

    def to_bytes(self, offsets: np.ndarray) -> np.ndarray:
        return offsets + self.excess[np.searchsorted(self.char_at, offsets)]


def unit_starts(data: np.ndarray) -> np.ndarray:
    """The byte offset of each unit: a run of the letters A to Z, or any other single character."""
    letter = (data | 0x20) - np.uint8(97) < 26
    start = ~letter & (data & 0xC0 != 0x80)
    start[:1] |= letter[:1]
    start[1:] |= letter[1:] & ~letter[:-1]
    return np.flatnonzero(start)


def rearrange_text(text: bytes, draws: tuple[int, ...], plain_percent: int, suffix_first_percent: int) -> tuple:
    """``(n, form, prefix_chars, middle_chars, output)`` of one text, decided by four random numbers."""
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    n = len(starts)
    if not n or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    cuts = np.append(starts, len(data))[sorted((draws[0] % (n + 1), draws[1] % (n + 1)))]
    first, second = cuts.tolist()
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    first, second = CharacterIndex(data).to_chars(cuts).tolist()
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, second - first, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row.

    ``n`` counts the text's units, and ``form`` tells how ``output`` is laid
    out: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, the text as it was. Texts that are empty or hold a mark stay
    plain, and so does a share of the others. The cuts and the form follow from
    ``seed`` and ``doc_id`` alone, so a repeated run or task gives the same
    output, and rows that repeat an id are cut by the same numbers. A null text
    is an empty one; a null id draws like an empty id.
    """

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        for doc_id, text in source:
            key = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
            draws = tuple(int.from_bytes(key[i : i + 4], "big") for i in range(0, 16, 4))
            yield doc_id, *rearrange_text(text or b"", draws, plain_percent, suffix_first_percent)

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    out = map_columns(rows, ["doc_id", "text"], run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return out.withColumn("output", F.col("output").cast("string"))


def restored(form: Column, output: Column) -> Column:
    """The original text of an output. No part of a rearranged text holds a mark, so the marks alone tell the parts."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def infill_digests(docs: DataFrame) -> DataFrame:
    """Each document's form and cuts, with digests of its output and of the text restored from that."""
    done = rearrange(docs)
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
