"""Quality rules for texts: word statistics and compression bands.

Repetitive text compresses far better than prose, random characters hardly at all. The
zstandard ratio (compressed to raw bytes) of a whole text and of each of its chunks must
lie in a band. Short texts compress worse, so each length has limits of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souklake.llm.frames import map_tables
from souklake.llm.hashing import BASE, U64, mix, range_hashes, slices, utf8_buffer, word_bounds

# Bytes from which a band holds, and its lowest and highest ratio.
BANDS = ((0, 0.0, 9.0), (200, 0.30, 0.98), (400, 0.30, 0.85), (800, 0.28, 0.78), (1600, 0.27, 0.74), (6400, 0.22, 0.70))
CHUNK = 4096
CHUNK_BAND = (0.25, 0.75)
SYMBOLS = b"#*$%&|<>"


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys)
    same = np.append(keys[order][1:] == keys[order][:-1], False)
    out = np.zeros(len(keys), bool)
    out[order] = same | np.append(False, same[:-1])
    return out


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, and words in repeated
    runs of three words. Words are what spaces and the controls from tab to carriage
    return separate; upper and lower case differ."""
    parts = []
    for part in slices(texts):
        data, offsets = utf8_buffer(part)
        starts, ends, before = word_bounds(data, offsets)
        counts = np.diff(before)
        total = lambda marks: np.diff(np.append(0, np.cumsum(marks))[offsets])
        inside = np.zeros(len(data) + 1, np.int8)
        np.add.at(inside, starts, 1), np.add.at(inside, ends, -1)
        characters = total((np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80))
        symbols = total(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))

        values = data.astype(U64)
        text = np.repeat(np.arange(len(counts)), counts)
        own = mix(np.arange(len(counts), dtype=U64) + U64(BASE))  # tells equal runs of different texts apart
        words = range_hashes(values, starts, ends)
        first = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, np.int64)
        runs = mix(mix(mix(words[first] + own[text[first]]) * U64(BASE) + words[first + 1]) * U64(BASE) + words[first + 2])
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[first[_repeated(runs)] + k] = True

        breaks = np.flatnonzero(data == 0x0A)
        line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        line_ends = np.minimum(np.append(line_starts[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)])
        lettered = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends = line_starts[lettered], line_ends[lettered]
        line_text = np.searchsorted(offsets, line_starts, "right") - 1
        _, kept = np.unique(range_hashes(values, line_starts, line_ends) ^ own[line_text], return_index=True)
        lines = np.bincount(line_text, minlength=len(counts)) - np.bincount(line_text[kept], minlength=len(counts))
        parts.append((counts, characters, symbols, lines, np.bincount(text[covered], minlength=len(counts))))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return {k: np.concatenate(v).astype(np.int64) for k, v in zip(names, zip(*parts))}


def in_band(data: memoryview, compressor: zstandard.ZstdCompressor) -> tuple[float | None, bool]:
    """Ratio of a whole text, and whether it and its chunks lie in their bands."""
    size = len(data)
    if not size:
        return None, True
    ratio = len(compressor.compress(data)) / size
    low, high = next(b[1:] for b in reversed(BANDS) if size >= b[0])
    good = low <= ratio <= high
    # The last chunk ends where the text ends, so it may overlap the one before.
    for start in [*range(0, size - CHUNK, CHUNK), size - CHUNK] if size > CHUNK else []:
        good = good and CHUNK_BAND[0] <= len(compressor.compress(data[start : start + CHUNK])) / CHUNK <= CHUNK_BAND[1]
    return ratio, good


def judge(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """One row for each document: its id, the ``statistics``, ``base_failed`` (fewer than
    ``least_words`` words, or more than the share ``most_repeated`` of them in repeated
    runs), ``kept`` (not failed, and compressible within the bands) and ``ratio``.
    Null and empty texts have no words and fail. Repeated rows get equal results."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def measure(batch: pa.RecordBatch) -> dict:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        ratios, good = zip(*[in_band(memoryview(t.as_buffer()) if t.is_valid else memoryview(b""), compressor) for t in batch["text"]])
        return {"id": batch["id"]} | {k: pa.array(v) for k, v in statistics(batch["text"]).items()} | {
            "ratio": pa.array(ratios, pa.float64()), "good": pa.array(good)}

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measured = map_tables(rows, measure, f"id {rows.schema['id'].dataType.simpleString()}, {counts}, ratio double, good boolean")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    return measured.select(F.col("id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "ratio")
