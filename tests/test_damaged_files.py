"""Compaction of raw order objects; the damaged texts are made up for the test."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from souklake.functions.salvage import complete_records
from souklake.sources import schemas as S

text = st.text(st.sampled_from('a}{]["\\,: é'), max_size=4)
record = st.dictionaries(text, st.one_of(text, st.none(), st.lists(text, max_size=2), st.dictionaries(text, text, max_size=1)), max_size=3)


def _brute_force(line: str) -> int:
    """Records of the longest start of the line that can be closed."""
    for end in range(len(line), 0, -1):
        if line[end - 1] == "}":
            try:
                return len(json.loads(line[:end] + "]}")["data"])
            except (ValueError, KeyError, TypeError):
                pass
    return 0


@given(st.lists(record, max_size=4), st.integers(0, 200), st.booleans())
def test_complete_records_are_those_before_the_cut(records, cut, spaced):
    line = json.dumps({"data": records}, ensure_ascii=False, separators=None if spaced else (",", ":"))[:cut]
    found = complete_records(line)
    assert [json.loads(r) for r in found] == records[: len(found)] and len(found) == _brute_force(line)


def test_other_damage():
    assert complete_records('{"page": {"n": 1}, "data": [{"a": 1}, {"b": 2}] } trailing') == ['{"a": 1}', '{"b": 2}']
    assert complete_records('{"data": [{"a": 1} {"b": 2}]}') == ['{"a": 1}']
    assert complete_records("") == complete_records("[1]") == complete_records('{"data": {"a": 1}}') == complete_records("[" * 100_000) == []
