"""Byte-pair encoding and decoding with exact ids, by dynamic programming over prefixes.

Encoding a word by merges in order of rank has a property that allows one pass from
left to right: the encoding of every prefix ends with one certain token, and what
stands before it is the encoding of the shorter prefix. An automaton lists the
vocabulary's tokens that end at each byte; the one whose *pair* with the last token
before it survives all merges is the prefix's last token. Following these tokens back
from the end gives the ids. Time grows with the word's length, for any word.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.llm.frames import packed, unpacked

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
FOREVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary file:
    visible Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Vocabulary:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, source: str):
        self.source = source
        data = json.loads(source)
        ids = data["model"]["vocab"]
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        back = {c: b for b, c in self.letters.items()}
        self.bytes = {i: bytes(back[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.bytes.update({i: t.encode() for t, i in self.special.items()})
        self.ranks, self.parts = {}, {}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = (ids[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self.ranks[left, right] = rank
            self.parts.setdefault(ids["".join(merge if not isinstance(merge, str) else merge.split(" "))], (rank, left, right))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self.parts:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def __reduce__(self):
        return Vocabulary, (self.source,)

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int, int]]:
        """Tokens that stood at one edge of ``token``, with the ranks of their first and last merge."""
        ends = FOREVER
        while True:
            begins = self.parts[token][0] if token in self.parts else -1
            yield token, begins, ends
            if begins < 0:
                return
            token, ends = self.parts[token][side], begins

    def stays(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are never merged across their border."""
        edge = list(self._edge(right, 1))
        return not any(max(a_begins, b_begins) < self.ranks.get((a, b), -1) < min(a_ends, b_ends + 1)
                       for a, a_begins, a_ends in self._edge(left, 2) for b, b_begins, b_ends in edge)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, whose bytes are never merged with other words'."""
        rest = word[1:] if word[:1] == " " else word
        if rest.isascii() and rest.isalnum():  # such bytes stand for themselves
            data = word if rest is word else self.letters[32] + rest
        else:
            data = word.encode().decode("latin-1").translate(self.letters)
        last, sizes, pairs = [0] * (len(data) + 1), [0] * (len(data) + 1), self.pairs
        for end, (token, size) in self.automaton.iter(data):
            end += 1
            if sizes[end]:
                continue
            if size < end:
                pair = last[end - size] << 32 | token
                stays = pairs.get(pair)
                if stays is None:
                    if len(pairs) > 1_000_000:
                        pairs.clear()
                    stays = pairs[pair] = self.stays(last[end - size], token)
                if not stays:
                    continue
            last[end], sizes[end] = token, size
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        ids.reverse()
        return ids

    def _packed(self, word: str) -> bytes:
        if len(self.words) > 300_000:
            self.words.clear()
        ids = self.words[word] = array("I", self.encode_word(word)).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the vocabulary's special strings in it become their own ids."""
        out, seen = [], self.words.get
        for k, part in enumerate(self.split.split(text) if self.split else [text]):
            out += [np.uint32(self.special[part]).tobytes()] if k % 2 else [seen(w) or self._packed(w) for w in WORDS.findall(part)]
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return text_of(ids, self.bytes)


def text_of(ids: np.ndarray, tokens: dict[int, bytes]) -> str:
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of ``text`` as an integer array; null and empty texts have none.
    An input column named like ``ids`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        parts = [shared.value.encode(t.as_py() or "") for t in texts]
        offsets = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(np.int32)))

    once = F.arrow_udf(run, "array<int>").asNondeterministic()  # else Spark encodes again for each later use of the ids
    rows = packed(docs, text=F.col(text)).select("row", once("text").alias("ids"))
    return unpacked(rows, **{ids: F.col("ids")})


def with_digests(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add SHA-256 digests: ``ids_sha256`` of the ids as little-endian 32-bit integers, and
    ``decoded_sha256`` of the text that they decode to, in UTF-8."""
    little_endian = F.arrow_udf(_bytes_of_ids, "binary")(ids)
    return docs.select("*", F.sha2(little_endian, 256).alias("ids_sha256"), F.sha2(decoded(F.col(ids), docs, vocabulary), 256).alias("decoded_sha256"))


def _bytes_of_ids(values: pa.Array) -> pa.Array:
    return pa.array([v.values.to_numpy().astype("<u4").tobytes() if v.is_valid else b"" for v in values], pa.binary())


def decoded(ids: Column, docs: DataFrame, vocabulary: Vocabulary) -> Column:
    """The text of an integer array of ids of ``docs``; a null array is an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.bytes)

    def run(values: pa.Array) -> pa.Array:
        return pa.array([text_of(v.values.to_numpy(), shared.value) if v.is_valid else "" for v in values], pa.string())

    return F.arrow_udf(run, "string")(ids)
