"""Groups of near-duplicate documents.

Documents link when the sets of their word shingles are at least ``similarity``
alike (intersection over union). The work is arranged so that no group of copies,
however large, is expanded into pairs:

- documents with equal sets become one class and go on as one row;
- MinHash bands file each class under ``BANDS`` keys, and only keys that several
  classes share go on;
- within a key, *odd sketches* estimate the similarity: one MinHash sample from
  each of ``BINS`` bins is folded into a bitmap of parities, and the bits set in the
  XOR of two bitmaps tell how many samples differ. First, trees tie the classes that
  look alike; their links are confirmed on the full shingle sets and make groups;
- keys that still hold several groups are searched again, now for every pair of
  different groups that an error of the estimate could hide. These are confirmed too.

A pair at a similarity of 0.75 shares none of the keys with a probability of 5e-6.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souklake.llm.frames import map_tables, stored, within
from souklake.llm.hashing import BASE, U64, mix, shingle_sets, slices
from souklake.operators.graph import component_labels
from souklake.session import ensure_checkpoint_dir

BANDS, ROWS = 32, 4
BINS, BITS = 8192, 4096
MARGIN, MORE = 0.045, 0.015  # almost four standard deviations of an estimate, and what full bins add
BLOCK = 1024  # classes of a key that are compared at a time with as many others


def _fingerprints(texts: pa.Array, size: int) -> dict[str, pa.Array]:
    """Set size, two sums that identify the set, band keys and odd sketch of each text."""
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=U64) * U64(BASE)) | U64(1)
    parts = []
    for part in slices(texts):
        hashes, offsets = shingle_sets(part, size)
        n = np.diff(offsets)
        some = np.flatnonzero(n)
        at = offsets[some]
        sums, bands = np.zeros((2, len(n)), U64), np.zeros((len(n), BANDS), U64)
        sketches, samples = np.zeros((len(n), BITS // 8), np.uint8), np.zeros(len(n), np.int64)
        if len(some):
            sums[:, some] = np.add.reduceat(hashes, at), np.add.reduceat(mix(hashes + U64(BASE)), at)
            for k, factor in enumerate(factors):
                bands[some, k // ROWS] = mix(bands[some, k // ROWS] * U64(BASE) + np.minimum.reduceat(hashes * factor, at) + U64(k))
            text = np.repeat(np.arange(len(n)), n)
            bins = text * BINS + (hashes >> U64(64 - BINS.bit_length() + 1)).astype(np.int64)
            first = np.append(True, bins[1:] != bins[:-1])  # hashes are sorted, so this is the bin's smallest
            text, bit = text[first], (mix(hashes[first]) & U64(BITS - 1)).astype(np.int64)
            samples = np.bincount(text, minlength=len(n))
            sketches = np.packbits(np.bincount(text * BITS + bit, minlength=len(n) * BITS).astype(np.uint8).reshape(-1, BITS) & 1, axis=1)
        parts.append((n, samples, *sums, bands, sketches))
    n, samples, a, b, bands, sketches = (np.concatenate(x) for x in zip(*parts))
    return {
        "n_shingles": pa.array(n), "samples": pa.array(samples.astype(np.int32)), "set_a": pa.array(a.view(np.int64)), "set_b": pa.array(b.view(np.int64)),
        "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
        "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()),
    }


def estimate(n: np.ndarray, samples: np.ndarray, sketches: np.ndarray, i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
    """Estimated similarity of sets ``i`` and ``j``, from the odd bits of their sketches."""
    odd = np.bitwise_count(sketches[i] ^ sketches[j]).sum(-1, dtype=np.int64)
    differing = -BITS / 2 * np.log1p(-2 * np.minimum(odd, BITS // 2 - 1) / BITS)
    shared = np.maximum(samples[i] + samples[j] - differing, 0) / 2
    alike = 0.75
    for _ in range(3):  # the share of bins that the union fills depends on the similarity itself
        alike = np.minimum(shared / (BINS * -np.expm1(-(n[i] + n[j]) / (1 + alike) / BINS)), 1)
    return alike


def margin(m: np.ndarray | int, n: np.ndarray | int) -> np.ndarray:
    """By how much an estimate may be too low. It grows with the share of bins that the
    sets fill, as more samples then share the bits of a sketch."""
    return MARGIN - MORE * np.expm1(-(m + n) / 2 / BINS) + 3 / (m + n)  # a lost sample weighs more in a small set


def _tree(n: np.ndarray, samples: np.ndarray, sketches: np.ndarray, similarity: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that tie all members of a key that look alike, directly or over others."""
    free, edges = np.arange(len(n)), []
    while len(free) > 1:
        queue, free = [free[0]], free[1:]
        while queue and len(free):
            member = queue.pop()
            near = estimate(n, samples, sketches, member, free) >= similarity
            edges.append((np.full(near.sum(), member), free[near]))
            queue.extend(free[near])
            free = free[~near]
    return edges


def _across(n: np.ndarray, samples: np.ndarray, sketches: np.ndarray, groups: np.ndarray, bands: np.ndarray, band: int,
            similarity: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members of different groups that may be alike in spite of their estimate.
    The largest group's members are only compared with the others. Of all keys that a
    pair shares, only the first lists it."""
    every, edges = np.arange(len(n)), []
    sizes = np.bincount(groups)
    for member in np.flatnonzero(groups != sizes.argmax()):
        others = every[(groups != groups[member]) & ((groups == sizes.argmax()) | (every > member))]
        near = others[estimate(n, samples, sketches, member, others) >= similarity - margin(n[member], n[others])]
        near = near[bands[member][(bands[near] == bands[member]).argmax(1)] == band]
        edges.append((np.full(len(near), member), near))
    return edges


def _candidates(classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of classes to confirm. With a column ``component``, pairs of
    different components that are possible; else links between all that look alike."""
    grouped = "component" in classes.columns
    group = ["component", "bands"] if grouped else []
    filed = classes.select("id", *group[:1], F.explode("bands").alias("band"))
    several = F.min("component") != F.max("component") if grouped else F.count("*") > 1
    shared = filed.groupBy("band").agg(F.count("*").alias("members"), several.alias("several")).where("several")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    filed = filed.join(shared, "band").select("id", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    member = ["id", "n_shingles", "samples", "sketch", *group]
    keys = filed.join(classes.select(*member), "id").groupBy(
        "band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")).agg(
        F.sort_array(F.collect_list(F.struct(*member))).alias("members")).where("size(members) > 1")

    def compare(batch: pa.RecordBatch) -> dict:
        lists = batch["members"]
        members = lists.flatten()
        n, samples = (members.field(k).to_numpy().astype(np.int64) for k in ("n_shingles", "samples"))
        sketches = np.frombuffer(b"".join(members.field("sketch").to_pylist()), U64).reshape(len(n), -1)
        if grouped:
            groups = members.field("component").dictionary_encode().indices.to_numpy()
            bands = members.field("bands").flatten().to_numpy().reshape(len(n), -1)
        ends = np.cumsum(pa.compute.list_value_length(lists).to_numpy())
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end, band in zip(np.append(0, ends[:-1]), ends, batch["band"].to_pylist()):
            own = [x[start:end] for x in (n, samples, sketches)]
            for x, y in _across(*own, groups[start:end], bands[start:end], band, similarity) if grouped else _tree(*own, similarity):
                a.append(x + start), b.append(y + start)
        ids = members.field("id")
        return {"a": ids.take(pa.array(np.concatenate(a))), "b": ids.take(pa.array(np.concatenate(b)))}

    kind = classes.schema["id"].dataType.simpleString()
    pairs = map_tables(keys.select("band", "members"), compare, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct().checkpoint()


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    kind = texts.schema["id"].dataType.simpleString()

    def sets(batch: pa.RecordBatch) -> dict:
        hashes, lengths = zip(*[(h, np.diff(o)) for h, o in (shingle_sets(p, size) for p in slices(batch["text"]))])
        offsets = np.append(0, np.cumsum(np.concatenate(lengths))).astype(np.int32)
        return {"id": batch["id"], "shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(hashes).view(np.int64)))}

    named = pairs.select(F.col("a").alias("id")).distinct().union(pairs.select("b").distinct())
    full = stored(map_tables(within(texts, named, ["id"]), sets, f"id {kind}, shingles array<long>"), "shingles")
    both = pairs.join(full.toDF("b", "_b"), "b").join(full.toDF("a", "_a"), "a")
    shared = both.select("a", "b", F.size("_a").alias("m"), F.size("_b").alias("n"), F.size(F.array_intersect("_a", "_b")).alias("shared"))
    return shared.where(F.col("shared") >= F.lit(similarity) * (F.col("m") + F.col("n") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, similarity: float = 0.75) -> DataFrame:
    """One row for each document: its id, ``n_shingles`` (distinct runs of ``size``
    words), ``component_id`` (the smallest id that it reaches over links, its own
    included) and ``kept``, true for the one document of a group that has that id.

    Texts are lower-cased in A-Z. A text of fewer words is one shingle; null and empty
    texts have none and link with nothing. Rows without an id are not grouped: their
    component is null and they are kept. Repeated rows get equal results, so both are
    kept or neither; rows that share an id but not a text count as one document when
    that id stands for both of their groups.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    prints = stored(map_tables(
        texts, lambda batch: {"id": batch["id"]} | _fingerprints(batch["text"], size),
        f"id {kind}, n_shingles long, samples int, set_a long, set_b long, bands array<long>, sketch binary"), "sketches")
    sets = ["set_a", "set_b", "n_shingles"]
    classes = prints.where("n_shingles > 0 and id is not null").groupBy(*sets).agg(
        F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("samples", "bands", "sketch")]).checkpoint()
    labels = component_labels(_confirmed(_candidates(classes, similarity), texts, size, similarity))
    grouped = classes.join(labels, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node").checkpoint()
    more = _confirmed(_candidates(grouped, similarity), texts, size, similarity)
    for end in ("a", "b"):  # links between groups
        more = more.join(grouped.select(F.col("id").alias(end), F.col("component").alias(f"_{end}")), end).drop(end)
    joined = component_labels(more.select("_a", "_b")).toDF("component", "_joined")
    named = grouped.join(joined, "component", "left").select(*sets, F.coalesce("_joined", "component").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return prints.select("id", *sets).join(named, sets, "left").select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
