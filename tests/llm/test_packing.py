"""Packing: every token once, no overlaps, and few sequences."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from souklake.llm import packing
from souklake.llm.packing import pack, plan

FILE = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def first_fit(counts: dict[int, int], size: int) -> int:
    """Sequences that first fit by decreasing length needs, piece by piece."""
    free: list[int] = []
    for n in sorted(counts, reverse=True):
        at = 0
        for _ in range(counts[n]):
            while at < len(free) and free[at] < n:
                at += 1
            if at == len(free):
                free.append(size)
            free[at] -= n
    return len(free)


def test_plan_holds_every_piece_and_wastes_little():
    r = random.Random(2)
    for case in range(300):
        size = r.choice([7, 30, 2048])
        counts = {r.randint(1, size): r.choice([1, 2, 3, 200]) for _ in range(r.randrange(0, 60))}
        patterns = plan(counts, size)
        held = defaultdict(int)
        for lengths, number in patterns:
            assert number > 0 and sum(lengths) <= size
            for n in lengths:
                held[n] += number
        assert held == counts, case
        assert sum(n for _, n in patterns) <= 1.03 * first_fit(counts, size) + 1


def test_long_blank_stretches(monkeypatch):
    library, tokens, r = Tokenizer.from_file(str(FILE)), packing.encoding(FILE.read_text()), random.Random(3)
    blank = "\n" * 1_500_000
    assert packing.token_ids(blank + "\na", tokens).tolist() == [*packing.token_ids(blank, tokens), *packing.token_ids("\na", tokens)]
    monkeypatch.setattr(packing, "BLANKS", re.compile(packing.BLANKS.pattern.replace("50000", "3")))
    for _ in range(1000):
        text = "".join(r.choice([" ", "  ", "\n", "\t", "a", "B", "1", ".", "'s", "é", "\x1c", "\u3000", "\r\n", "<|endoftext|>", "    "]) for _ in range(20))
        assert packing.token_ids(text, tokens).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_are_the_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").limit(300).select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame([(10_001, None, "x"), (10_002, "", "x"), (10_003, "word <|endoftext|> " * 3000, "x")], "doc_id long, text string, lang string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    library = Tokenizer.from_file(str(FILE))
    rows = pack(docs.repartition(3), FILE.read_text()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for i, own in by_doc.items():
        ids = np.array(library.encode(texts[i], add_special_tokens=False).ids + [0], "<u4")
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // 2048)
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 2048 + 1


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE.read_text()).collect() == []
