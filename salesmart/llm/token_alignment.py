"""Align the tokens that two tokenizers give the same text.

Both tokenizers cover the same bytes, so the offsets where a token of each ends
cut a text into groups that mean the same. Where tokens correspond one to one,
the two lists of ends are equal at the current shift between their indexes:
stretches of growing length are compared at once and jumped. Only irregular
groups are walked token by token, and each sets the shift anew.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import map_columns
from salesmart.llm.files import written
from salesmart.llm.prefix_bpe import SPACE, byte_characters, read_vocabulary


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side come before each common end, ends being given in ascending order.

    Both arrays must close with the same end.
    """
    whole_a, whole_b = a.astype(np.int64).tobytes(), b.astype(np.int64).tobytes()
    a, b = a.tolist(), b.tolist()
    size, i, j = len(a), 0, 0
    firsts, shifts, lengths = [], [], []
    while i < size:
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        # One pair of ends agrees; see how far this shift between the indexes holds.
        first, shift = i, j - i
        i += 1
        if i < size and a[i] == b[i + shift]:
            at, other, end, step = 8 * i, 8 * (i + shift), 8 * size, 32
            while at < end and whole_a[at : at + step] == whole_b[other : other + step]:
                at, other, step = at + step, other + step, 2 * step
            while step > 8:
                step //= 2
                if at < end and whole_a[at : at + step] == whole_b[other : other + step]:
                    at, other = at + step, other + step
            i = min(at, end) // 8
        j = i + shift
        firsts.append(first)
        shifts.append(shift)
        lengths.append(i - first)
    lengths = np.array(lengths, np.int64)
    cuts = np.arange(1, lengths.sum() + 1) + np.repeat(firsts - np.cumsum(lengths) + lengths, lengths)
    return cuts, cuts + np.repeat(np.array(shifts, np.int64), lengths)


# How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# All white space at the end of a text; before a word, all but the last character.
LONG_SPACE = re.compile(f"[{SPACE}]{{9999,}}(?=[{SPACE}]|\\Z)")


class TokenPair:
    """Two tokenizers, a byte-level one (a) and a piece model with byte fallback (b), and the bytes of their tokens."""

    def __init__(self, vocabulary: str, pieces: bytes):
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        ids = json.loads(vocabulary)["model"]["vocab"]
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = bytes(map(byte_of.__getitem__, token))
        ranks = {token: i for i, token in enumerate(self.bytes_a) if token}
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        most = max(len(self.bytes_a), len(self.bytes_b))
        # Each id as text, with the mark that may follow it.
        self.names = np.array([[f"{i}{mark}" for i in range(most)] for mark in ",|;"], "S")

    def _encode_a(self, text: str) -> list[int]:
        """The byte-level ids. Very long white space, which the splitter can't take in, is cut out by its rule and merged as it is."""
        ids, at = [], 0
        for found in LONG_SPACE.finditer(text):
            ids += self.a.encode_ordinary(text[at : found.start()]) + self.a._encode_single_piece(found.group().encode())
            at = found.end()
        return ids + self.a.encode_ordinary(text[at:])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both sides for a text with a blank before it; None if the pieces' bytes differ from it.

        Byte-level tokens always give back their text.
        """
        b = self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text.encode():
            return None
        return np.array(self._encode_a(" " + text)), np.array(b)

    def possible_pairs(self) -> np.ndarray:
        """All pairs of tokens that can end together, as ``a << 32 | b``, in order.

        One's bytes must then end the other's, so the vocabularies alone bound their number.
        """
        named = []
        for tokens in (self.bytes_a, self.bytes_b):
            ids: dict[bytes, list[int]] = {}
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
            named.append(ids)
        pairs = {a << 32 | b for a, t in enumerate(self.bytes_a) for i in range(len(t)) for b in named[1].get(t[i:], ())}
        pairs |= {a << 32 | b for b, t in enumerate(self.bytes_b) for i in range(len(t)) for a in named[0].get(t[i:], ())}
        return np.array(sorted(pairs), np.int64)

    def group_text(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        """The groups as text: ids of a, a bar, ids of b, and a semicolon between groups."""
        parts = np.empty(len(a) + len(b), self.names.dtype)
        for ids, cuts, others, mark in ((a, cuts_a, np.append(0, cuts_b[:-1]), 1), (b, cuts_b, cuts_a, 2)):
            sizes = np.diff(cuts, prepend=0)
            marks = np.zeros(len(ids), np.int64)
            marks[cuts - 1] = mark
            parts[np.arange(len(ids)) + np.repeat(others, sizes)] = self.names[marks, ids]
        return parts.tobytes().replace(b"\0", b"")[:-1].decode()


@lru_cache(maxsize=1)
def _token_pair(vocabulary: str, pieces: bytes) -> TokenPair:
    return TokenPair(vocabulary, pieces)


def read_token_pair(vocabulary_path: str, pieces_path: str) -> tuple[tuple[str, bytes], np.ndarray]:
    """The contents of both tokenizer files, and the pairs of tokens that can end together."""
    with open(pieces_path, "rb") as file:
        files = read_vocabulary(vocabulary_path), file.read()
    return files, TokenPair(*files).possible_pairs()


def align_documents(docs: DataFrame, files: tuple[str, bytes], pairs: np.ndarray) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, links)`` for every row.

    ``groups`` lists the ids of both sides between common ends, such as
    ``5,6|9;7|3``. ``links`` holds, for each group, the place of its last two
    tokens among ``TokenPair.possible_pairs``, as little-endian 32-bit numbers.
    Strings of special tokens are plain text. A null or empty text has no
    tokens, nor has one that a tokenizer doesn't give back byte for byte.
    Rows are independent: repeated rows and null ids come back as they are.
    ``files`` and ``pairs`` come from ``read_token_pair``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((files, pairs))

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        files, pairs = shared.value
        tokens = _token_pair(*files)
        for doc_id, text in source:
            ids = tokens.encode(text) if text else None
            if ids is None:
                yield doc_id, 0, 0, 0, "", b""
                continue
            a, b = ids
            cuts_a, cuts_b = common_ends(np.cumsum(tokens.sizes_a[a]), np.cumsum(tokens.sizes_b[b]))
            links = np.searchsorted(pairs, a[cuts_a - 1] << 32 | b[cuts_b - 1])
            yield doc_id, len(a), len(b), len(cuts_a), tokens.group_text(a, b, cuts_a, cuts_b), links.astype("<u4").tobytes()

    return map_columns(docs, ["doc_id", "text"], run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def count_links(aligned: DataFrame) -> np.ndarray:
    """How often each possible pair is linked in all documents, up to the last pair seen.

    Tasks add up their own counts first, and the driver receives one number for
    each pair, whose number the vocabularies bound.
    """

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        sums = np.zeros(0, np.int64)
        for (links,) in source:
            found = np.frombuffer(links, "<u4")
            if len(found):
                top = int(found.max()) + 1
                if top > len(sums):
                    sums = np.pad(sums, (0, top - len(sums)))
                if len(found) > len(sums) // 16:
                    sums[:top] += np.bincount(found, minlength=top)
                else:
                    np.add.at(sums, found, 1)
        seen = np.flatnonzero(sums)
        yield from zip(seen.tolist(), sums[seen].tolist())

    parts = map_columns(aligned, ["links"], run, "pair int, count long")
    sums = parts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    pairs = sums["pair"].to_numpy()
    counts = np.zeros(pairs.max() + 1 if len(pairs) else 0, np.int64)
    counts[pairs] = sums["count"].to_numpy()
    return counts


def alignment_report(docs: DataFrame, vocabulary_path: str, pieces_path: str) -> DataFrame:
    """How well each document's alignment agrees with that of the whole corpus.

    ``n_links`` counts its links, ``count_sum`` adds up how often all documents
    link the same two ids, and ``n_best`` counts the links to the id that the
    token of the second tokenizer is linked to most often. ``groups_sha256`` is
    the digest of its groups, empty for a document without tokens.
    """
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    files, pairs = read_token_pair(vocabulary_path, pieces_path)
    aligned = align_documents(docs, files, pairs)
    aligned = written(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-links")
    counts = count_links(aligned)
    second = pairs[: len(counts)] & 0xFFFFFFFF
    most = np.zeros(1 + int(second.max(initial=0)), np.int64)
    np.maximum.at(most, second, counts)
    shared = docs.sparkSession.sparkContext.broadcast((counts, counts == most[second]))

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        counts, best = shared.value
        for *row, links in source:
            found = np.frombuffer(links, "<u4")
            yield *row, len(found), int(best[found].sum()), int(counts[found].sum())

    kept = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return map_columns(aligned, [*kept, "links"], run, schema)
