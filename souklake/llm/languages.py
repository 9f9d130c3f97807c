"""Language identification by compression.

Each language has a raw-content dictionary for zstandard: a stretch of its own text. A
text is compressed with every dictionary; it belongs to the language whose dictionary
leaves the fewest bytes. If the runner-up comes close, the answer is marked as open.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souklake.llm.frames import packed, unpacked

UNDETERMINED = "und"


def learn(docs: DataFrame, label: str = "lang", text: str = "text", size: int = 1 << 16, texts: int = 256) -> dict[str, bytes]:
    """Dictionaries of at most ``size`` bytes from at most ``texts`` texts of each label,
    with equal parts of each. The choice is by hash, so it does not depend on the order
    of rows, and copies of one text count once. Null labels and texts teach nothing."""
    part = size // texts
    known = docs.select(F.col(label).alias("label"), F.xxhash64(text).alias("h"), F.substring(text, 1, 4 * part).alias("text"))
    first = Window.partitionBy("label").orderBy("h", "text")
    chosen = known.where(F.col("label").isNotNull() & (F.length("text") > 0)).groupBy("label", "h").agg(F.min("text").alias("text"))
    rows = chosen.withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts).collect()
    parts: dict[str, list[bytes]] = {}
    for r in sorted(rows, key=lambda r: (r.label, r.n)):
        parts.setdefault(r.label, []).append(r.text.encode())
    return {k: b"\n".join(v[: max(part, size // len(p))] for v in p)[-size:] for k, p in parts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = 0.02, level: int = 1) -> DataFrame:
    """Add ``language``, ``score`` and ``clear`` to every row of ``docs``.

    The score tells how far the best language lies ahead of the next: 0.5 is a tie. An
    answer is ``clear`` if the next one needs more bytes by ``margin`` (a share). Texts
    that are null or have no letter are ``und`` with a score of 0; so is any text if
    there are no dictionaries. Ties go to the first label in order. Whole texts are
    read. Input columns with the names of the new ones are replaced."""
    names = sorted(dictionaries)
    shared = docs.sparkSession.sparkContext.broadcast([dictionaries[n] for n in names])
    tools: list[zstandard.ZstdCompressor] = []

    def compare(texts: pa.Array) -> pa.Array:
        if not tools:
            for content in shared.value:
                data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                data.precompute_compress(level=level)
                tools.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False))
        found, scores, clear = [], [], []
        for value in texts:
            sizes = sorted((len(t.compress(value.as_buffer())), n) for t, n in zip(tools, names)) if value.is_valid else []
            ahead = (sizes[1][0] - sizes[0][0]) / sizes[0][0] if len(sizes) > 1 else 1.0
            found.append(sizes[0][1] if sizes else UNDETERMINED)
            scores.append(1 - 0.5 / (1 + 20 * ahead) if sizes else 0.0)
            clear.append(bool(sizes) and ahead >= margin)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64()), pa.array(clear, pa.bool_())], ["language", "score", "clear"])

    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    rows = packed(docs, text=lettered).select("row", F.arrow_udf(compare, "language string, score double, clear boolean")("text").alias("found"))
    return unpacked(rows, language=F.col("found.language"), score=F.col("found.score"), clear=F.col("found.clear"))
