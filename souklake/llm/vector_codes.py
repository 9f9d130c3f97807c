"""Compression of vectors to short codes: each part of a vector becomes the index of the
nearest entry in that part's codebook.

Codebooks are trained by Lloyd's rounds over all vectors, in exact integers. A round
compares only what can have changed: a part whose entry has not moved knows its exact
distance from before, so only the moved entries can beat it. Parts whose entry has moved
look at the whole codebook again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souklake.llm.frames import map_tables, stored

LARGEST = 1 << 26  # component size up to which squared distances and their sums stay exact


def whole_numbers(vectors: DataFrame, vector: str, vec_id: str, label: str, scale: int) -> DataFrame:
    """``(id, label, v)`` with ``v = floor(scale * x)``, without null vectors and those
    with null or non-finite components."""
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & usable).select(
        F.col(vec_id).alias("id"), F.col(label).alias("label"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, the lowest one of several, and the squared distance."""
    far = np.zeros((len(parts), len(book)), np.int64)
    for k in range(parts.shape[1]):
        far += (parts[:, k, None] - book[None, :, k]) ** 2
    best = far.argmin(1)
    return best, far[np.arange(len(far)), best]


def assigned(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, book: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New indexes and distances of one part position, where only the entries ``moved``
    differ from those that ``codes`` and ``errors`` were made with."""
    codes, errors = codes.copy(), errors.copy()
    again = np.isin(codes, moved)
    codes[again], errors[again] = _nearest(parts[again], book)
    rest = np.flatnonzero(~again)
    if len(moved) and len(rest):
        best, far = _nearest(parts[rest], book[moved])
        best = moved[best]
        wins = (far < errors[rest]) | ((far == errors[rest]) & (best < codes[rest]))
        codes[rest[wins]], errors[rest[wins]] = best[wins], far[wins]
    return codes, errors


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _flat(lists: pa.Array, parts: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), parts, -1)


def _assign(rows: DataFrame, books: np.ndarray, moved: list[np.ndarray]) -> DataFrame:
    """Rows with new ``codes`` and ``errors`` for each part; rows without any search in full."""
    shared = rows.sparkSession.sparkContext.broadcast((books, moved))
    first = "codes" not in rows.columns

    def search(batch: pa.RecordBatch) -> dict:
        books, moved = shared.value
        v = _flat(batch["v"], len(books))
        if first:
            found = [_nearest(v[:, p], books[p]) for p in range(len(books))]
        else:
            codes, errors = (_flat(batch[c], len(books))[:, :, 0] for c in ("codes", "errors"))
            found = [assigned(v[:, p], codes[:, p], errors[:, p], books[p], moved[p]) for p in range(len(books))]
        codes, errors = (np.stack([f[k] for f in found], 1).astype(np.int64) for k in (0, 1))
        return {"id": batch["id"], "label": batch["label"], "v": batch["v"], "codes": _lists(codes), "errors": _lists(errors)}

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([*[rows.schema[c] for c in ("id", "label", "v")], T.StructField("codes", longs), T.StructField("errors", longs)])
    return stored(map_tables(rows, search, schema, 4096), "vector-codes")


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each used entry replaced by the floored mean of its parts. Every task
    sums its own rows first, so the driver gets one row for each entry."""
    parts, entries, width = books.shape

    def sums(batch: pa.RecordBatch) -> dict:
        v, codes = _flat(batch["v"], parts), _flat(batch["codes"], parts)[:, :, 0]
        slot = (np.arange(parts) * entries + codes).ravel()
        used, at, n = np.unique(slot, return_inverse=True, return_counts=True)
        total = np.zeros((len(used), width), np.int64)
        np.add.at(total, at, v.reshape(-1, width))
        return {"slot": pa.array(used), "n": pa.array(n), "total": _lists(total)}

    partial = map_tables(rows.select("v", "codes"), sums, "slot long, n long, total array<long>", 4096)
    totals = [F.sum(F.col("total")[k].cast("decimal(38,0)")).alias(f"t{k}") for k in range(width)]
    new = books.copy()
    for slot, n, *total in partial.groupBy("slot").agg(F.sum("n"), *totals).collect():
        new[slot // entries, slot % entries] = [int(t) // n for t in total]
    return new


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             vector: str = "embedding", vec_id: str = "vec_id", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``(id, label, codes, errors)`` for each usable vector, with the index of the nearest entry
    and the squared distance to it for each part, and the codebooks as an array of
    ``parts x entries x width`` integers.

    Components are ``floor(scale * x)``. Null vectors and those with null or non-finite
    components are left out. The codebooks start with the vectors of the smallest ids (null
    ids last, repeated ids by their components); fewer vectors give fewer entries, none an
    empty result. Repeated rows are coded each for itself. Vectors must be equally long, by a
    multiple of ``parts``, and components within 2^26, else a ``ValueError`` says so.
    """
    rows = stored(whole_numbers(vectors, vector, vec_id, label, scale), "whole-vectors")
    shape = rows.agg(F.min(F.size("v")), F.max(F.size("v")), F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()
    width = shape[0] or 0
    if shape[0] != shape[1] or width % parts:
        raise ValueError(f"vectors have {shape[0]} to {shape[1]} components; all must have the same multiple of {parts}")
    if (shape[2] or 0) > LARGEST:
        raise ValueError(f"components reach {shape[2] / scale:g}; at most {LARGEST / scale:g} can be coded exactly")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    books = np.array([r.v for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    if not first or not width:
        none = F.array_repeat(F.lit(0).cast("long"), parts)
        return rows.select("id", "label", none.alias("codes"), none.alias("errors")), books
    coded = _assign(rows, books, [])
    for _ in range(rounds):
        new = _means(coded, books)
        moved = [np.flatnonzero((a != b).any(1)) for a, b in zip(new, books)]
        books = new
        coded = _assign(coded, books, moved)
    return coded.select("id", "label", "codes", "errors"), books


def decoded(coded: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """``coded`` with ``vector``: the approximate vector that the codes stand for."""
    shared = coded.sparkSession.sparkContext.broadcast(books)

    def look_up(codes: pa.Array) -> pa.Array:
        books = shared.value
        found = books[np.arange(len(books)), _flat(codes, len(books))[:, :, 0]]
        return _lists(((found + 0.5) / scale).reshape(len(codes), -1))

    return coded.withColumn("vector", F.arrow_udf(look_up, "array<double>")("codes"))


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal text, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
