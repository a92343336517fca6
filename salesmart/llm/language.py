"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vectors of three successive
letters, rotated by their place, are multiplied into one for the trigram, and
the trigram vectors of a text add up to its profile. A language's prototype is
the sum over its training texts; a document gets the language whose prototype
has the largest cosine with its profile (Joshi, Halseth and Kanerva, 2016).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import map_columns
from salesmart.llm.shingles import mix

KEPT = 1 << 15


class Profiles:
    """Profiles of texts; trigram vectors are made when first seen."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self.row: dict[int, int] = {}
        self.vectors = np.zeros((1024, dimensions), np.float32)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            seed = mix(np.uint64(code) * np.uint64(1 << 20) + np.arange(self.dimensions, dtype=np.uint64))
            self.letters[code] = np.where(seed >> np.uint64(63), 1, -1).astype(np.float32)
        return self.letters[code]

    def _rows(self, grams: np.ndarray) -> np.ndarray:
        """Places of the trigrams' vectors in the table."""
        if len(self.row) + len(grams) > KEPT:
            self.row.clear()
        rows = [self.row.get(g, -1) for g in grams.tolist()]
        for i, at in enumerate(rows):
            if at < 0:
                gram = int(grams[i])
                rows[i] = self.row[gram] = len(self.row)
                if len(self.row) > len(self.vectors):
                    self.vectors = np.concatenate((self.vectors, np.zeros_like(self.vectors)))
                a, b, c = (gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF)
                self.vectors[rows[i]] = np.roll(self._letter(a), 2) * np.roll(self._letter(b), 1) * self._letter(c)
        return np.array(rows)

    def bundle(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the trigrams' vectors, each taken ``counts`` times."""
        total = np.zeros(self.dimensions)
        for low in range(0, len(grams), KEPT // 8):
            rows = self._rows(grams[low : low + KEPT // 8])
            total += counts[low : low + KEPT // 8].astype(np.float32) @ self.vectors[rows]
        return total


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct letter trigrams and their counts; none if it has no letter.

    Letters are lower case; whatever stands between words counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return codes[:0], codes[:0]
    codes = np.where(letter, codes, 32)
    codes = codes[np.concatenate(([True], letter[1:] | letter[:-1]))]
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def learn_prototypes(labelled: DataFrame, dimensions: int = 512) -> dict[str, np.ndarray]:
    """One prototype for each language of ``labelled`` (``text``, ``lang``).

    Each task adds up its own texts; only one vector for each language reaches
    the driver. Texts without letters and rows without a language are left out.
    """

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        sums: dict[str, Counter] = {}
        for text, lang in source:
            grams, counts = trigrams(text)
            if len(grams):
                sums.setdefault(lang, Counter()).update(dict(zip(grams.tolist(), counts.tolist())))
        profiles = Profiles(dimensions)
        for lang, found in sums.items():
            yield lang, profiles.bundle(np.array([*found]), np.array([*found.values()])).tolist()

    known = labelled.where("text is not null and lang is not null")
    parts = map_columns(known, ["text", "lang"], run, "lang string, total array<double>")
    sums = parts.select("lang", F.posexplode("total").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("total")).collect()
    return {r["lang"]: np.array([x["value"] for x in r["total"]]) for r in sorted(rows, key=lambda r: r["lang"])}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row.

    ``score`` is the cosine with the chosen prototype, 0 if negative; ties go
    to the language first in the alphabet. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if no prototype was learned.
    Only the text is looked at.
    """
    names = list(prototypes)
    table = np.array([v / (np.linalg.norm(v) or 1) for v in prototypes.values()])
    dimensions = table.shape[1] if names else 1

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        profiles = Profiles(dimensions)
        for doc_id, text in source:
            grams, counts = trigrams(text or "")
            if not names or not len(grams):
                yield doc_id, "und", 0.0
                continue
            found = profiles.bundle(grams, counts)
            cosines = table @ found / (np.linalg.norm(found) or 1)
            best = int(cosines.argmax())
            yield doc_id, names[best], float(min(1, max(0, cosines[best])))

    return map_columns(docs, ["doc_id", "text"], run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
