"""Token ids against the tokenizers library, and round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from souklake.llm.bpe import Vocabulary, decoded, encode

FILE = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(FILE.read_text())


def odd_texts():
    r = random.Random(4)
    yield from ["", " ", "a", "aaaaaaaaaaaaaaaaaaaaaaaaa", "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "it's we'll I'D", "\x1c\x85 　 \t\r\n\n", "é \U0001f600\U0001f468‍\U0001f469", "1234567890" * 30]
    letters = ["abcdefghij", "ab ", "  \n\t'", "éèüßñ€漢字ع", "the ing tion er ", "\U0001f600‍️", "=-_*/#", "0123456789abcdef"]
    for n in range(1500):
        yield "".join(r.choice(r.choice(letters)) for _ in range(r.randrange(1, 60)))
    yield "".join(chr(r.choice([*range(1, 0xD800), *range(0xE000, 0x11000)])) for _ in range(3000) if True)


def test_ids_are_those_of_the_tokenizers_library(vocabulary, mid_dir):
    import pyarrow.parquet as pq

    texts = [*odd_texts(), *pq.read_table(f"{mid_dir}/documents.parquet")["text"].to_pylist()[:150]]
    library = Tokenizer.from_file(str(FILE))
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = vocabulary.encode(text)
        assert ids.tolist() == expected.ids, repr(text[:80])
        assert vocabulary.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_column_round_trip(spark, vocabulary):
    rows = [(1, "Ünïcode words, and\n more", "x"), (1, None, None), (None, "", "y")]
    docs = encode(spark.createDataFrame(rows, "doc_id int, text string, ids string"), vocabulary)
    back = docs.select("doc_id", "text", decoded(docs.ids, docs, vocabulary).alias("back")).collect()
    assert [r.back for r in back] == [r[1] or "" for r in rows]
    assert encode(spark.createDataFrame([], "text string"), vocabulary).collect() == []
