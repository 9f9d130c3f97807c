"""Packing of tokenised documents into training sequences of a fixed length.

Only how many pieces there are of each length matters for a packing, and lengths are
bounded by the sequence. So the plan is made on a table of counts: pieces of more than
a third of a sequence are matched first, at most two to a sequence and each with the
longest that fits; shorter ones then go where they leave the smallest gap. Identical
sequences are planned as one pattern with a count. Each piece finds its place from its
number among the pieces of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souklake.llm.bpe import byte_letters
from souklake.llm.frames import map_tables
from souklake.session import ensure_checkpoint_dir

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def encoding(tokenizer: str) -> tiktoken.Encoding:
    """The encoding that the JSON text of a byte-level BPE tokenizer file describes."""
    data = json.loads(tokenizer)
    back = {c: b for b, c in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    ranks = {bytes(back[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def token_ids(text: str, tokens: tiktoken.Encoding) -> np.ndarray:
    """Ids of a text, its special strings included.

    The encoding's regular expression cannot read very long blank stretches. They are cut
    out where it would cut them: before the last blank, which goes with the next word.
    """
    out, at = [], 0
    for blank in BLANKS.finditer(text):
        last = blank.end() == len(text) or text.startswith(tuple(tokens.special_tokens_set), blank.end())
        end = blank.end() - (not last)
        out += [tokens.encode_to_numpy(text[at : blank.start()], allowed_special="all"), tokens._encode_single_piece(text[blank.start() : end])]
        at = end
    return np.concatenate([*out, tokens.encode_to_numpy(text[at:], allowed_special="all")]) if out else tokens.encode_to_numpy(text, allowed_special="all")


def plan(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, number of sequences)`` patterns that hold ``counts[length]`` pieces of each length."""
    left = {n: c for n, c in counts.items() if c}
    gaps: dict[int, list[list]] = {}  # by free space: patterns that have it
    free: list[int] = []

    def add(lengths: tuple[int, ...], number: int) -> None:
        gap = size - sum(lengths)
        if gap not in gaps:
            gaps[gap] = []
            insort(free, gap)
        gaps[gap].append([lengths, number])

    large = sorted(n for n in left if 3 * n > size)
    while large:
        first = large[-1]
        fits = bisect_left(large, size - first + 1)
        partner = large[fits - 1] if fits else None
        if partner is None:
            add((first,), left.pop(first))
            large.pop()
            continue
        number = left[first] // 2 if partner == first else min(left[first], left[partner])
        if number:
            add((first, partner), number)
        for n in (first, partner):
            left[n] -= number
        if partner == first and left[first]:
            left[first] -= 1  # the odd one out still takes the next shorter piece
            other = large[-2] if len(large) > 1 else None
            add((first, other) if other else (first,), 1)
            if other:
                left[other] -= 1
        large = [n for n in large if left.get(n)]
    for n in sorted((n for n in left if 3 * n <= size), reverse=True):
        while left[n]:
            at = bisect_left(free, n)
            if at == len(free):
                each = min(size // n, left[n])
                add((n,) * each, left[n] // each)
                left[n] %= each
                continue
            gap = free[at]
            pattern = gaps[gap][-1]
            each = min(gap // n, left[n])
            number = min(pattern[1], left[n] // each)
            pattern[1] -= number
            if not pattern[1]:
                gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], free[at]
            left[n] -= number * each
            add(pattern[0] + (n,) * each, number)
    return [(tuple(p), n) for patterns in gaps.values() for p, n in patterns]


def _places(patterns: list[tuple[tuple[int, ...], int]], size: int) -> tuple[np.ndarray, ...]:
    """For the pieces of each length, in ranges of their numbers: first sequence and offset."""
    rows, numbers, sequence = [], dict.fromkeys(range(size + 1), 0), 0
    for lengths, number in patterns:
        offset = 0
        for n in lengths:
            rows.append((n << 44 | numbers[n], sequence, offset))
            numbers[n] += number
            offset += n
        sequence += number
    return tuple(np.array(x, np.int64) for x in zip(*sorted(rows))) if rows else (np.zeros(0, np.int64),) * 3


def pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Tokenise each text, add the id ``end`` and cut what is longer than ``size``; the
    first piece is the shorter one. ``part`` and ``number`` count equal lengths in a task."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    tools: dict = {}

    def cut(batch: pa.RecordBatch) -> dict:
        if not tools:
            tools.update(encoding=encoding(shared.value), seen=np.zeros(size + 1, np.int64))
        out, row = [], []
        for k, value in enumerate(batch["text"].to_pylist()):
            ids = np.append(token_ids(value or "", tools["encoding"]), end).astype("<u4")
            start, stop = 0, len(ids) % size or size
            while start < len(ids):
                length = stop - start
                out.append((len(out) and row[-1] == k and out[-1][0] + 1 or 0, start, length, zlib.crc32(ids[start:stop].tobytes()), tools["seen"][length]))
                row.append(k)
                tools["seen"][length] += 1
                start, stop = stop, stop + size
        piece, start, length, crc, number = (np.array(x, np.int64) for x in zip(*out))
        return {"id": batch["id"].take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start), "length": pa.array(length),
                "ids_crc32": pa.array(crc), "part": pa.array(np.full(len(row), TaskContext.get().partitionId())), "number": pa.array(number)}

    return map_tables(rows, cut, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, part long, number long")


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each piece of a document: the id, ``piece`` (from 0), ``start`` (tokens
    before it in its document), ``length``, ``ids_crc32``, and its place: ``sequence_id``
    and ``offset``. Sequences have no gaps before their end.

    ``tokenizer`` is the JSON text of a byte-level BPE file. Null and empty texts are one
    piece that holds only ``end``. Repeated rows and ids are packed each for itself.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cut = pieces(docs, tokenizer, size, end, text, doc_id).checkpoint()
    counts = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    totals = dict(counts.groupBy("length").agg(F.sum("n")).collect())  # one row for each length
    keys, sequences, offsets = _places(plan(totals, size), size)

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        key = length.to_numpy() << 44 | number.to_numpy()
        at = np.searchsorted(keys, key, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    number = F.col("number") + F.col("before")
    placed = cut.join(firsts, ["length", "part"]).withColumn("place", F.arrow_udf(place, "sequence_id long, offset long")("length", number))
    return placed.select(F.col("id").alias(doc_id), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
