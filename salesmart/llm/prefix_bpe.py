"""Exact byte-pair encoding by dynamic programming over the prefixes of a word.

Greedy merging always ends a given prefix with the same last token. So one
table entry for each prefix is enough: an automaton finds the tokens that end
there, a compatibility test of neighbouring tokens picks the right one, and the
encoding is read backwards along the entries. The work grows with the length
of the word, however long it is.

Reads the vocabulary files of tokenizers with word ends: each word's last token
carries the end mark. Beyond Latin letters, normalising a text and cutting it into
words is left to the tokenizers library, as each version of Unicode has other letters.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from salesmart.llm.batches import map_columns

SPACE = r"\t-\r \x85\xa0  -     　"
# Letters before the combining marks are composed and the same in all versions of Unicode.
SETTLED = "\u0300"
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+"
END = "</w>"
NEVER = 1 << 60
KEPT_WORDS = 300_000


def byte_characters() -> str:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


class PrefixEncoder:
    """Encodes and decodes texts with one vocabulary.

    Tokens are named by their text, with a tab in place of the end mark; no
    byte is written as a tab.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError("a BPE vocabulary with word ends is needed")
        mark = lambda token: token.replace(END, "\t")
        self.ids = {mark(t): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.rank: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = map(mark, pair)
            self.rank[a, b] = rank
            self.parts[a + b] = a, b
        self.fits: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if token not in self.parts or self._meeting(*self.parts[token]) == self.parts[token]:
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.byte_names = byte_characters()
        self.latin_words = regex.compile(WORD).findall
        bare = Tokenizer.from_str(json.dumps({**spec, "added_tokens": [], "model": {**model, "vocab": {}, "merges": []}}))
        self.normalise, self.words = bare.normalizer.normalize_str, bare.pre_tokenizer.pre_tokenize_str
        self.chunk = re.compile(f"[^{SPACE}]+")
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, tuple[bytes, str]] = {}

    def _spine(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that touch one side of ``token`` while it is merged, each with the rank of the merge that ends it."""
        out, ends = [], NEVER
        while True:
            out.append((token, ends))
            if token not in self.parts:
                return out[::-1]
            ends = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _meeting(self, left: str, right: str) -> tuple[str, str] | None:
        """The first two tokens that merge across the border of ``left`` and ``right``, if any do."""
        a, b = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            rank = self.rank.get((x, y), NEVER)
            # Lower ranks merge first, and of equal ones the leftmost.
            if rank < x_ends and rank <= y_ends and rank < NEVER:
                return x, y
            if x_ends == y_ends == NEVER:
                return None
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _fit(self, left: str, right: str) -> bool:
        key = left, right
        if key not in self.fits:
            if len(self.fits) > 2 * KEPT_WORDS:
                self.fits.clear()
            self.fits[key] = self._meeting(left, right) is None
        return self.fits[key]

    def encode_word(self, word: str) -> list[str]:
        """The tokens of one word, whose bytes are given as printable characters."""
        text = word + "\t"
        last: list[str | None] = [None] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            start = end + 1 - len(token)
            if last[end + 1] is None and (start == 0 or last[start] is not None and self._fit(last[start], token)):
                last[end + 1] = token
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def _entry(self, chunk: str) -> tuple[bytes, str]:
        """The ids and tokens of a run of characters without white space."""
        if max(chunk) < SETTLED:
            words = [w.encode().decode("latin-1").translate(self.byte_names) for w in self.latin_words(chunk.lower())]
        else:
            words = [word for word, _ in self.words(self.normalise(chunk))]
        tokens = [t for word in words for t in self.encode_word(word)]
        entry = b"".join(self.ids[t].to_bytes(4, "little") for t in tokens), " ".join(tokens).replace("\t", END)
        if len(chunk) <= 64:
            if len(self.known) >= KEPT_WORDS:
                # Frequent words are seen early, so the later half goes.
                for word in [*self.known][KEPT_WORDS // 2 :]:
                    del self.known[word]
            self.known[chunk] = entry
        return entry

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a text as little-endian 32-bit numbers, and their decoded text."""
        entries: list[tuple[bytes, str]] = []
        known, entry = self.known.get, self._entry
        for piece in self.split.split(text) if self.split else [text]:
            if piece in self.special:
                entries.append((self.special[piece].to_bytes(4, "little"), piece))
            else:
                entries += [known(chunk) or entry(chunk) for chunk in self.chunk.findall(piece)]
        return b"".join([e[0] for e in entries]), " ".join([e[1] for e in entries])


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PrefixEncoder:
    return PrefixEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row: its token ids as little-endian 32-bit numbers, and the text they decode to.

    A null or empty text has no tokens and decodes to an empty text. Rows are
    independent: repeated rows and null ids come back as they are. The
    vocabulary file is read once by the driver and sent to the workers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        encoder = _encoder(shared.value)
        for doc_id, text in source:
            yield doc_id, *encoder.encode(text or "")

    return map_columns(docs, ["doc_id", "text"], run, "doc_id long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: what identifies each encoding, without its bulk."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(source: Iterable[tuple]) -> Iterator[tuple]:
        encoder = _encoder(shared.value)
        for doc_id, text in source:
            ids, decoded = encoder.encode(text or "")
            yield doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded.encode("utf-8")).hexdigest()

    return map_columns(docs, ["doc_id", "text"], run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

