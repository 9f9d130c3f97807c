"""Range hashes of a batch without any text."""

from __future__ import annotations

import numpy as np

from souklake.llm import hashing


def test_first_batch_without_text(monkeypatch):
    monkeypatch.setattr(hashing, "_TABLES", {})
    none = np.zeros(0, np.int64)
    assert len(hashing.range_hashes(none.astype(np.uint64), none, none)) == 0
