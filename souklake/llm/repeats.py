"""Removal of long passages that occur more than once in a corpus.

Every string of ``length`` bytes that also starts anywhere else is removed, at
all of its places. Strings are compared by refining buckets of positions, from
coarse to fine, as bucket-pointer refinement sorts suffixes:

1. Each string is filed under its smallest ``gram``-byte part. Starts that share
   that part's place form a *run*. A run's first bucket is the part; a second
   identifier, of all bytes its strings cover, settles runs that repeat whole.
2. Only runs in buckets with differing members go on. They are cut into cells of
   ``CELL`` starts, whose buckets are the bytes common to the cell's strings,
   refined by the identifier of all the bytes that they cover.
3. Cells that still differ are refined start by start: the identifiers of the few
   bytes before and after the common part are all that is left to compare.

Most of a corpus leaves at the first step, with one small row for about a hundred
bytes. No step pairs the members of a bucket: buckets are only counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.llm.frames import map_tables, packed, settled, stored, unpacked, within
from souklake.llm.hashing import BASE, U64, inverse_powers, mix, powers, slices, utf8_buffer, word_bounds

CELL = 16  # starts in a cell of the second step
GRAM = 100  # bytes of the part under which a string is filed
TEXTS = 1_000_000  # keys of texts with spans, 16 bytes each, that are sent to all tasks


def _places(starts: np.ndarray, ends: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words go that fill ``pad`` bytes at least, a space included: the end of each
    word's room, and for each byte of a word its place before and after."""
    n = ends - starts
    room = np.cumsum(np.maximum(n + 1, pad))
    byte = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return room, np.repeat(starts, n) + byte, np.repeat(room - np.maximum(n + 1, pad), n) + byte


def _buffer(texts: pa.Array, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts; with ``pad``, of their words, each filled up with spaces."""
    data, offsets = utf8_buffer(texts)
    if not pad:
        return data, offsets
    starts, ends, before = word_bounds(data, offsets)
    room, old, new = _places(starts, ends, pad)
    room = np.append(0, room)
    out = np.full(room[-1], 0x20, np.uint8)
    out[new] = data[old]
    return out, room[before]


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data + U64(1)) * powers(len(data)), out=sums[1:])
    return sums


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * inverse_powers(len(sums))[starts])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from minima up to and from block borders."""
    blocks = np.full(-(-len(values) // width) * width, U64(2**64 - 1))
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def _runs(texts: pa.Array, length: int, gram: int, pad: int) -> dict[str, np.ndarray]:
    """Runs of starts by text: first and last start, place of the part, and both identifiers."""
    found, done = [], 0
    for part in slices(texts):
        data, offsets = _buffer(part, pad)
        if len(data) >= length:
            sums = _sums(data)
            grams = mix((sums[gram:] - sums[:-gram]) * inverse_powers(len(sums))[: len(sums) - gram])
            ranked = grams & U64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=U64)
            at = (_window_minimum(ranked, length - gram + 1) & U64(0xFFFFFFFF)).astype(np.int64)
            text = np.repeat(np.arange(len(part)), np.diff(offsets))[: len(at)]
            whole = np.arange(len(at)) + length <= offsets[text + 1]
            new = np.ones(len(at) + 1, bool)
            new[1:-1] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new[:-1] & whole)
            last = np.flatnonzero(whole & (new[1:] | ~np.append(whole[1:], False)))
            at, text = at[first], text[first]
            content = _between(sums, first, last + length) + mix((at - first).astype(U64) * U64(BASE) + (last - first).astype(U64))
            found.append((text + done, first - offsets[text], last - offsets[text], at - offsets[text], grams[at], content))
        done += len(part)
    names = ("text", "first", "last", "at", "bucket", "whole")
    return {k: np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i, k in enumerate(names)}


def _cells(texts: pa.Array, runs: pa.ListArray, length: int, pad: int) -> dict:
    """Cut the listed runs of each text into cells, with the bytes that differ inside one."""
    out, done = [], 0
    for part in slices(texts):
        data, offsets = _buffer(part, pad)
        own = runs.slice(done, len(part))
        text = np.repeat(np.arange(len(part)), pa.compute.list_value_length(own).to_numpy())
        first, last, at = (own.flatten().field(k).to_numpy().astype(np.int64) for k in ("first", "last", "at"))
        low, high = (at - last) // CELL, (at - first) // CELL  # cells count back from the part's place
        count = high - low + 1
        run = np.repeat(np.arange(len(text)), count)
        cell = low[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        start = offsets[text[run]]
        end_start = at[run] - cell * CELL  # the cell's last start
        a, b = np.maximum(first[run], end_start - CELL + 1), np.minimum(last[run], end_start)
        sums = _sums(data)
        common = _between(sums, start + end_start, start + end_start - CELL + 1 + length) + mix(cell.astype(U64) + U64(BASE))
        content = _between(sums, start + a, start + b + length) + mix((end_start - a).astype(U64) * U64(BASE) + (b - a).astype(U64))
        padded = np.concatenate([np.zeros(CELL, np.uint8), data, np.zeros(CELL, np.uint8)])
        sides = [padded[(start + x)[:, None] + np.arange(CELL, 2 * CELL - 1)] for x in (end_start - CELL + 1, end_start - CELL + 1 + length)]
        out.append((text[run] + done, a, b, end_start, common, content, *sides))
        done += len(part)
    return {k: np.concatenate([o[i] for o in out]) for i, k in enumerate(("text", "first", "last", "end", "bucket", "whole", "before", "after"))}


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == U64 else values)


def _binary(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(n + 1, dtype=np.int32) * width), pa.py_buffer(np.ascontiguousarray(rows))])


def _refine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose content occurs again, and one row for each content of the buckets
    that hold several. Buckets are counted with partial sums, never gathered."""
    others = [c for c in rows.columns if c not in ("bucket", "whole")]
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1")
    shared = stored(rows.join(shared.drop("n"), "bucket"), "buckets")
    mixed = shared.where("mixed").drop("mixed")
    contents = mixed.groupBy("bucket", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*others)).alias("r"))
    again = mixed.join(contents.where("n > 1").select("bucket", "whole"), ["bucket", "whole"], "left_semi")
    return shared.where("not mixed").drop("mixed").unionByName(again), contents.select("bucket", "whole", "r.*")


def repeated_spans(docs: DataFrame, length: int = 400, gram: int = GRAM, pad: int = 0) -> DataFrame:
    """``docs(id, h, text)`` -> ``(id, h, spans)``: the starts, as ``(first, last)``
    ranges, at which a string of ``length`` bytes begins that also begins elsewhere.
    ``h`` tells rows with the same id apart. Texts without such a start have no row.
    With ``pad``, strings are those of the words, each filled up to ``pad`` bytes."""
    gram = min(gram, length - CELL)
    key = f"id {docs.schema['id'].dataType.simpleString()}, h long"

    def runs(batch: pa.RecordBatch) -> dict:
        r = _runs(batch["text"], length, gram, pad)
        text = r.pop("text")
        return {"id": batch["id"].take(pa.array(text)), "h": batch["h"].take(pa.array(text))} | {
            k: _signed(v if k in ("bucket", "whole") else v.astype(np.int32)) for k, v in r.items()}

    def cells(batch: pa.RecordBatch) -> dict:
        r = _cells(batch["text"], batch["runs"], length, pad)
        text = r.pop("text")
        return {"id": batch["id"].take(pa.array(text)), "h": batch["h"].take(pa.array(text))} | {
            k: _binary(v) if v.ndim == 2 else _signed(v if k in ("bucket", "whole") else v.astype(np.int32)) for k, v in r.items()}

    first = stored(map_tables(docs, runs, f"{key}, first int, last int, at int, bucket long, whole long"), "runs")
    again, differing = _refine(first)
    listed = stored(differing.groupBy("id", "h").agg(F.collect_list(F.struct("first", "last", "at")).alias("runs")), "listed")
    wanted = within(docs, listed, ["id", "h"]).alias("d").join(listed, F.col("d.id").eqNullSafe(listed["id"]) & (F.col("d.h") == listed["h"])).select(
        "d.id", "d.h", "text", "runs")
    second = stored(map_tables(wanted, cells, f"{key}, first int, last int, end int, bucket long, whole long, before binary, after binary"), "cells")
    again_cells, differing = _refine(second)

    back = F.col("end") - F.col("start")  # bytes before the common part
    starts = differing.select("id", "h", "bucket", "end", "before", "after", F.explode(F.sequence("first", "last")).alias("start")).select(
        "id", "h", "start", "bucket", back.alias("back"),
        F.xxhash64(F.substring("before", CELL - back, CELL), F.expr(f"substring(after, 1, {CELL - 1} - end + start)")).alias("sides"))
    same = ["bucket", "back", "sides"]
    again_starts = starts.join(starts.groupBy(*same).count().where("count > 1"), same, "left_semi")
    spans = again.select("id", "h", "first", "last").unionByName(again_cells.select("id", "h", "first", "last")).unionByName(
        again_starts.select("id", "h", F.col("start").alias("first"), F.col("start").alias("last")))
    return spans.groupBy("id", "h").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _covered(size: int, spans: pa.Scalar, length: int) -> np.ndarray:
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, spans.values.field("first").to_numpy(), 1)
    np.add.at(edge, spans.values.field("last").to_numpy() + length, -1)
    return np.cumsum(edge[:-1]) > 0


def _covered_words(data: np.ndarray, spans: pa.Scalar, length: int, words: int) -> np.ndarray:
    """Marks the bytes of stretches of ``words`` words or ``length`` bytes at least that
    the spans over filled-up words cover, with the blanks inside."""
    pad = length // words
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    room, old, new = _places(starts, ends, pad)
    gone = np.zeros(len(data) + 2, bool)  # a byte before and one after the text
    gone[old + 1] = _covered(room[-1], spans, words * pad)[new]
    inside = gone[ends[:-1]] & gone[starts[1:] + 1]
    edge = np.zeros(len(gone), np.int8)
    edge[ends[:-1][inside] + 1], edge[starts[1:][inside] + 1] = 1, -1
    gone |= np.cumsum(edge) > 0
    first, last = np.flatnonzero(np.diff(gone.astype(np.int8))).reshape(-1, 2).T
    whole = np.searchsorted(ends, last, "right") - np.searchsorted(starts, first)
    short = (whole < words) & (last - first < length)
    for a, b in zip(first[short], last[short]):
        gone[a + 1 : b + 1] = False
    return gone[1:-1]


def _without(length: int, words: int | None):
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, own in zip(texts, spans):
            data = b"" if text.as_py() is None else text.as_py().encode()
            if not own.is_valid:
                kept.append(data), removed.append(0), runs.append(0)
                continue
            data = np.frombuffer(data, np.uint8)
            gone = _covered_words(data, own, length, words) if words else _covered(len(data), own, length)
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "removed", "spans"])

    # Else Spark cuts a second time to answer a filter on the results.
    return F.arrow_udf(cut, "kept binary, removed long, spans long").asNondeterministic()


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 400, words: int | None = None) -> DataFrame:
    """Add ``kept_bytes`` (the text's UTF-8 bytes without repeated passages), ``n_removed``
    (bytes) and ``n_spans`` (removed stretches) to every row of ``docs``.

    A byte goes if a string of ``length`` bytes covers it that starts at another place
    too, in the same text or another one; all of its places lose it. Strings never
    reach over the end of a text. Null and empty texts keep no bytes and lose none.
    Repeated rows are copies of each other, so they lose all long passages; null or
    repeated ids are allowed. A cut may fall inside a multi-byte character. Input
    columns with the names of the new ones are replaced.

    With ``words``, repeated passages of that many words go too, however short the words
    are, and the blanks between words need not be the same.
    """
    pad = length // words if words else 0
    keys = {"id": F.col(doc_id), "h": F.xxhash64(text)}
    texts = docs.select(*[c.alias(k) for k, c in keys.items()], F.col(text).alias("text"))
    spans = settled(lambda: repeated_spans(texts, words * pad if words else length, pad=pad), "spans")
    rows, own = packed(docs, **keys), F.col(f"row.`{text}`")
    same = lambda some: rows["id"].eqNullSafe(some["id"]) & (rows["h"] == some["h"])
    found = _without(length, words)(own, "spans").alias("cut")
    if spans.count() <= TEXTS:  # most texts have no spans and stay where they are
        named = F.broadcast(spans.select("id", "h"))
        whole = F.struct(F.coalesce(own, F.lit("")).cast("binary").alias("kept"), F.lit(0).cast("long").alias("removed"), F.lit(0).cast("long").alias("spans"))
        some = rows.join(named, same(named), "left_semi")
        cut = some.join(spans, some["id"].eqNullSafe(spans["id"]) & (some["h"] == spans["h"])).select("row", found).union(
            rows.join(named, same(named), "left_anti").select("row", whole.alias("cut")))
    else:
        cut = rows.join(spans, same(spans), "left").select("row", found)
    return unpacked(cut, kept_bytes=F.col("cut.kept"), n_removed=F.col("cut.removed"), n_spans=F.col("cut.spans"))


def readable(kept: Column) -> Column:
    """Bytes as text, without the halves of characters that a cut has left."""
    return F.translate(F.make_valid_utf8(kept.cast("string")), "\ufffd", "")
