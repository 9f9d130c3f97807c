"""Removal of benchmark passages from training texts.

The runs of ten words of all benchmark items form a hash set that every task gets.
Each text's own runs are looked up in it, and each find is verified word by word. Hit
stretches can then be cut out, or their documents dropped.

Benchmarks of more than ``BLOCK`` bytes are searched in several passes, each with a set of
bounded size. A pass reads what the last one has written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souklake.llm.frames import packed, stored, unpacked
from souklake.llm.hashing import U64, lower_ascii, range_hashes, slices, utf8_buffer, word_bounds

BLOCK = 8 << 20  # bytes of benchmark words in one set
FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>, kept: string>"
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])  # 0-9, a-z, beyond ASCII
CHUNK = 8192  # finds that are verified at once


class Words:
    """The words of a batch of texts: lower-cased bytes, bounds and hashes."""

    def __init__(self, texts: pa.Array):
        self.raw, self.offsets = utf8_buffer(texts)
        self.data = lower_ascii(self.raw)
        self.starts, self.ends, self.before = word_bounds(self.data, self.offsets, lambda d: ~IN_WORD[d])
        self.hashes = range_hashes(self.data.astype(U64), self.starts, self.ends)

    def runs(self, size: int, exactly: bool = False) -> np.ndarray:
        """First words of all runs of ``size`` words that lie in one text; with
        ``exactly``, of texts of no other length."""
        counts = np.diff(self.before)
        n = (counts == size).astype(np.int64) if exactly else np.maximum(counts - size + 1, 0)
        return np.repeat(self.before[:-1], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _same(a: Words, at: np.ndarray, b: Words, there: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words of ``a`` from each ``at`` equal those of ``b`` from ``there``."""
    same = np.ones(len(at), bool)
    for low in range(0, len(at), CHUNK):
        x, y = ((w[low : low + CHUNK, None] + np.arange(size)).ravel() for w in (at, there))
        n = a.ends[x] - a.starts[x]
        equal = n == b.ends[y] - b.starts[y]
        x, y, n = a.starts[x[equal]], b.starts[y[equal]], n[equal]
        byte = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        differs = a.data[np.repeat(x, n) + byte] != b.data[np.repeat(y, n) + byte]
        equal[np.flatnonzero(equal)[np.repeat(np.arange(len(n)), n)[differs]]] = False
        same[low : low + CHUNK] = equal.reshape(-1, size).all(1)
    return same


class Passages:
    """The distinct runs of words of benchmark items, sorted by hash, and which items hold each."""

    def __init__(self, items: pa.Array, texts: pa.Array, size: int):
        self.items, self.words, self.by_size = items, Words(texts), []
        counts = np.diff(self.words.before)
        firsts, owners, done = [], [], 0
        for n in sorted({min(int(c), size) for c in counts if c}):
            runs = self.words.runs(n, exactly=n < size)
            hashes = range_hashes(self.words.hashes, runs, runs + n)
            order = np.argsort(hashes, kind="stable")
            hashes, runs = hashes[order], runs[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | ~_same(self.words, runs[1:], self.words, runs[:-1], n))
            self.by_size.append((n, sum(map(len, firsts)), hashes[new], runs[new]))
            firsts.append(np.flatnonzero(new) + done)
            owners.append(np.searchsorted(self.words.before, runs, "right") - 1)
            done += len(runs)
        self.bounds = np.append(np.concatenate(firsts), done) if firsts else np.zeros(1, np.int64)
        self.owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)

    def hits(self, texts: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and number of the benchmark's run for every find."""
        found = [(np.zeros(0, np.int64),) * 3]
        for n, before, hashes, runs in self.by_size:
            at = texts.runs(n)
            own = range_hashes(texts.hashes, at, at + n)
            low = np.searchsorted(hashes, own)
            some = np.flatnonzero(low < len(hashes))
            some = some[hashes[low[some]] == own[some]]
            at, low, own = at[some], low[some], own[some]
            while len(at):  # a second turn only where different runs share a hash
                same = _same(texts, at, self.words, runs[low], n)
                found.append((at[same], np.full(same.sum(), n), low[same] + before))
                more = ~same & (np.append(hashes, U64(0))[low + 1] == own) & (low + 1 < len(hashes))
                at, low, own = at[more], low[more] + 1, own[more]
        return tuple(np.concatenate(x) for x in zip(*found))

    def ids(self, runs: np.ndarray) -> set[str]:
        """Ids of the items that hold one of the runs."""
        places = [self.owners[self.bounds[r] : self.bounds[r + 1]] for r in runs]
        return set(self.items.take(pa.array(np.unique(np.concatenate(places)))).drop_null().to_pylist())


def _search(passages: Passages, texts: pa.Array, earlier: pa.Array, cut: bool) -> pa.Array:
    """One struct for each text, with what earlier passes have found included."""
    words = Words(texts)
    first, size, run = passages.hits(words)
    edge = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + size, -1)
    names = [set() for _ in range(len(texts))]
    if len(first):
        pairs = np.unique(np.stack([np.searchsorted(words.before, first, "right") - 1, run], 1), axis=0)
        for own in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
            names[own[0, 0]] = passages.ids(own[:, 1])
    for k, old in enumerate(earlier):
        if old.is_valid:
            for span in old["spans"].as_py():
                edge[words.before[k] + span["first"]] += 1
                edge[words.before[k] + span["last"] + 1] -= 1
            names[k].update(old["items"].as_py())
    hit = np.cumsum(edge) > 0  # and a word that is not hit after the last one
    starts_text = np.zeros(len(hit), bool)
    starts_text[words.before] = True
    new = np.flatnonzero(hit & (starts_text | ~np.append(False, hit[:-1])))
    final = np.flatnonzero(hit[:-1] & (starts_text[1:] | ~hit[1:]))
    of = np.searchsorted(words.before, new, "right") - 1
    per_text = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(new - words.before[of]), pa.array(final - words.before[of])], ["first", "last"])
    kept = pa.nulls(len(texts), pa.string())
    if cut:
        gone = np.zeros(len(words.raw) + 1, np.int32)
        gone[words.starts[new]], gone[words.ends[final]] = 1, -1
        stays = np.cumsum(gone[:-1]) == 0
        kept = pa.array([words.raw[a:b][stays[a:b]].tobytes().decode() for a, b in zip(words.offsets[:-1], words.offsets[1:])], pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.before)), pa.ListArray.from_arrays(per_text, spans), pa.array([sorted(n) for n in names], pa.list_(pa.string())), kept],
        ["n_words", "spans", "items", "kept"])


def _searched(passages: Passages, cut: bool, spark) -> Column:
    shared = spark.sparkContext.broadcast(passages)

    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out, done = [], 0
        for part in slices(texts):
            out.append(_search(shared.value, part, earlier.slice(done, len(part)), cut))
            done += len(part)
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(out) if out else pa.nulls(0, earlier.type)

    # Else Spark searches again for each use of the result.
    return F.arrow_udf(search, FOUND).asNondeterministic()("text", "found")


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", cut: bool = False, block: int = BLOCK) -> DataFrame:
    """Add to every row of ``docs`` its number of words ``n_words``, the number ``n_hit`` of
    them that lie in a passage of the benchmark, the ids of the ``items`` that such passages
    come from, as sorted strings, and, with ``cut``, ``text`` without them.

    A passage is ``size`` words in a row of one item, or all words of a shorter item.
    Letters of A-Z count as lower case; words are digits, letters and everything beyond
    ASCII. Null and empty texts have no words; items without words hit nothing. An item
    without an id marks words but is not listed. Repeated items count once. Input
    columns with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    words = F.regexp_extract_all(F.translate(item_text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                 F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.array_join(words, " ").alias("words")).where("words != ''").distinct()
    items = stored(items, "benchmark-words")
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, -(-total // block))
    rows = packed(docs, found=F.lit(None).cast(FOUND))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).toArrow()  # a block's words at most
        passages = Passages(part["item"].combine_chunks(), part["words"].combine_chunks(), size)
        last = k == blocks - 1
        rows = rows.select("row", F.col(f"row.`{text}`").alias("text"), "found").select("row", _searched(passages, cut and last, spark).alias("found"))
        rows = rows if last else stored(rows, "benchmark-pass")
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    new = {"n_words": F.col("found.n_words"), "n_hit": n_hit, "items": F.col("found.items")}
    return unpacked(rows, **({text: F.when(n_hit > 0, F.col("found.kept")).otherwise(F.col(f"row.`{text}`"))} if cut else {}), **new)


def without_passages(docs: DataFrame, benchmark: DataFrame, drop: bool = False, **options) -> DataFrame:
    """``docs`` without benchmark passages: these are cut out of the texts, or, with
    ``drop``, their documents go. Options are those of :func:`find_passages`."""
    column = options.pop("text", "text")
    found = find_passages(packed(docs, text=F.col(column)), benchmark, cut=not drop, **options)
    return unpacked(found.where("n_hit = 0") if drop else found, **{column: F.col("text")}).select(*docs.columns)
