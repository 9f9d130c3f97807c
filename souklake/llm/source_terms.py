"""How the sources of a language differ in their use of words.

Words are counted by sorting pointers to their starts in a batch's text buffer, not by
making objects of them: pointers are ordered by eight bytes at a time, and only those that
tie go on with the next eight, as multikey quicksort does. Runs of equal words then give
the number of documents and of occurrences in each source.

From the counts, each source is compared with every other one of its language, and each
gets the words that it prefers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souklake.llm.frames import map_tables, stored
from souklake.llm.hashing import lower_ascii, slices, utf8_buffer, word_bounds

IN_TERM = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])  # a-z and everything beyond ASCII
SCALE = 1_000_000_000
DEPTH = 8  # steps of eight bytes; what ties after them is compared as a whole
CELLS = 1 << 22  # shares of terms by source that are compared at once


def _eight_bytes(padded: np.ndarray, at: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next ``left`` bytes (eight at most) from each place, as numbers that sort like text."""
    view = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    unused = (8 * (8 - np.clip(left, 1, 8))).astype(np.uint64)
    return np.where(left > 0, view[at].astype(np.uint64) >> unused << unused, np.uint64(0))


def sorted_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words between ``starts`` and ``ends`` by their bytes, equal ones in
    the order given, and where in it each run of equal words begins."""
    padded = np.append(data, np.zeros(8, np.uint8))
    order = np.arange(len(starts))
    new = np.zeros(len(starts) + 1, bool)
    new[[0, -1]] = True
    active = order.copy()  # places in the order whose words still tie
    for depth in range(DEPTH + 1):
        words = order[active]
        at = starts[words] + 8 * depth
        if depth < DEPTH:
            key = _eight_bytes(padded, np.minimum(at, len(data)), ends[words] - at)
        else:
            rest = [data[a:b].tobytes() for a, b in zip(at, ends[words])]
            rank = {r: k for k, r in enumerate(sorted(set(rest)))}
            key = np.array([rank[r] for r in rest], np.int64)
        run = np.cumsum(new[:-1])[active]
        by_key = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        order[active], key, run = words[by_key], key[by_key], run[by_key]
        new[active[1:]] |= (key[1:] != key[:-1]) & (run[1:] == run[:-1])
        first = np.flatnonzero(new)
        longer = np.logical_or.reduceat(np.append(ends[order] - starts[order] > 8 * (depth + 1), False), first)[:-1]
        active = np.flatnonzero(np.repeat(longer & (np.diff(first) > 1), np.diff(first)))
        if not len(active):
            break
    return order, np.flatnonzero(new[:-1])


def _counted(groups: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For each group and term of a few texts: the group, the term's place, occurrences and documents."""
    data, offsets = utf8_buffer(texts)
    data = lower_ascii(data)
    starts, ends, before = word_bounds(data, offsets, lambda d: ~IN_TERM[d])
    if not len(starts):
        return data, *(np.zeros(0, np.int64),) * 5
    order, first = sorted_pointers(data, starts, ends)
    run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    doc = np.searchsorted(before, order, "right") - 1
    new_doc = np.append(True, (run[1:] != run[:-1]) | (doc[1:] != doc[:-1]))
    slot, at = np.unique(run * (groups.max() + 1) + groups[doc], return_inverse=True)
    term = order[first[slot // (groups.max() + 1)]]
    return data, slot % (groups.max() + 1), starts[term], ends[term], np.bincount(at), np.bincount(at, new_doc).astype(np.int64)


def term_counts(docs: DataFrame) -> DataFrame:
    """``docs(lang, source, text)`` without nulls -> ``(lang, source, term, n, docs)``."""

    def count(batch: pa.RecordBatch) -> dict:
        codes = [c.dictionary_encode() for c in (batch["lang"], batch["source"])]
        width = len(codes[1].dictionary)
        pairs, group = np.unique(codes[0].indices.to_numpy().astype(np.int64) * width + codes[1].indices.to_numpy(), return_inverse=True)
        out, done = [], 0
        for part in slices(batch["text"], 4 << 20):
            data, own, start, end, n, docs = _counted(group[done : done + len(part)], part)
            size = end - start
            byte = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            terms = pa.LargeStringArray.from_buffers(len(own), pa.py_buffer(np.append(0, np.cumsum(size))), pa.py_buffer(data[np.repeat(start, size) + byte]))
            out.append(pa.RecordBatch.from_pydict({
                "lang": codes[0].dictionary.take(pa.array(pairs[own] // width)), "source": codes[1].dictionary.take(pa.array(pairs[own] % width)),
                "term": terms.cast(pa.string()), "n": pa.array(n), "docs": pa.array(docs)}))
            done += len(part)
        table = pa.Table.from_batches(out).combine_chunks()
        return {c: table[c].chunk(0) if table[c].num_chunks else pa.array([], table[c].type) for c in table.column_names}

    partial = map_tables(docs, count, "lang string, source string, term string, n long, docs long", 10_000)
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / (total + terms))``, exact for counts of any size."""
    above = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + terms).cast("decimal(20,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compared(rows: DataFrame) -> DataFrame:
    """Sum over all terms for each pair of a language's sources. ``rows`` hold the term's share in
    the sources ``at`` and, for all ``sources``, the share ``rest`` of a term that is missing."""

    def compare(batch: pa.RecordBatch) -> dict:
        out = {"lang": [], "source": [], "item": [], "value": []}
        langs = batch["lang"].dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.filter(pc.equal(langs.indices, k))
            sources, rest = own["sources"][0].as_py(), np.array(own["rest"][0].as_py(), np.int64)
            total = np.zeros((len(sources),) * 2, np.int64)
            step = max(1, CELLS // len(sources))
            for low in range(0, own.num_rows, step):
                part = own.slice(low, step)
                share = np.tile(rest, (part.num_rows, 1))
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part["at"]).to_numpy())
                share[row, part["at"].flatten().to_numpy()] = part["p"].flatten().to_numpy()
                for s in range(len(sources)):
                    total[s] += ((share[:, s : s + 1] - share) ** 2 // share).sum(0)
            a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
            out["lang"] += [lang] * len(a)
            out["source"] += [sources[i] for i in a]
            out["item"] += [sources[i] for i in b]
            out["value"] += total[a, b].tolist()
        return {c: pa.array(v, pa.int64() if c == "value" else pa.string()) for c, v in out.items()}

    return map_tables(rows, compare, "lang string, source string, item string, value long", 10_000)


def audit(docs: DataFrame, least: int = 3, top: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """For each source of each language, rows ``(lang, source, part, item, value, rank)``:

    - part ``pair``: how much its use of words differs from that of every other source ``item``,
    - part ``term``: the ``top`` words that it uses more than its language does.

    Words are letters and everything beyond ASCII, with A-Z in lower case; those in fewer
    than ``least`` documents of the language are left out. A word's share ``p`` is smoothed by one
    occurrence and scaled to whole numbers, and ``value`` is ``(p - q)^2 / q``, for pairs summed over
    all words of the language. Ties are ranked by ``item``. Null texts, languages and sources count
    as empty ones; a source without words is compared too. Repeated rows are documents of their
    own. Values fit 64 bits for languages of up to two billion words.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for k, c in (("lang", lang), ("source", source), ("text", text))])
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("by_source")).where(
            F.col("docs") >= least), "kept-terms")  # one entry for each source
    # One row for each language, with all its sources. Files tell Spark its size, by which it picks the joins.
    per_source = kept.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(per_source, ["lang", "source"], "left").groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("groups"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("words"))
    layout = stored(groups.join(terms, "lang", "left"), "sources")

    rows = kept.join(layout, "lang")
    at = F.transform("by_source", lambda s: F.array_position("groups.source", s["source"]).cast("int") - 1)
    p = F.transform(F.arrays_zip(at.alias("at"), F.col("by_source.n").alias("n")),
                    lambda s: share(s["n"], F.get("groups.n", s["at"]), F.col("terms")))
    rest = F.transform("groups.n", lambda n: share(F.lit(0).cast("long"), n, F.col("terms")))
    sums = _compared(rows.select("lang", "groups.source", at.alias("at"), p.alias("p"), rest.alias("rest")).withColumnRenamed("source", "sources"))
    pairs = layout.select("lang", F.explode("groups.source").alias("source"), "groups").select(
        "lang", "source", F.explode("groups.source").alias("item"), F.lit(0).cast("long").alias("value")).where("source != item")
    pairs = pairs.unionByName(sums).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    used = rows.select("lang", "term", F.explode(F.arrays_zip(F.col("by_source.source").alias("source"), p.alias("p"))).alias("s"),
                       share(F.col("total"), F.col("words"), F.col("terms")).alias("q"))
    preferred = used.where(F.col("s.p") > F.col("q")).select(
        "lang", "s.source", F.col("term").alias("item"), _divergence(F.col("s.p"), F.col("q")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [(part, rows.withColumn("rank", place)) for part, rows in (("pair", pairs), ("term", preferred))]
    pairs, preferred = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in ranked)
    return pairs.unionByName(preferred.where(F.col("rank") <= top))
