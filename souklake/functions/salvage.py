"""Complete records of damaged JSON documents.

Built-in JSON functions take a document as a whole or not at all. A document that was
cut off while it was written still holds all records before the cut.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = re.compile(r"[ \t\n\r]*")
_decode = json.JSONDecoder().raw_decode


def _after(mark: str, line: str, at: int) -> int:
    """The place of the next value after ``mark``, which must be what comes next."""
    at = _SPACE.match(line, at).end()
    if not line.startswith(mark, at):
        raise ValueError(f"no {mark} at {at}")
    return _SPACE.match(line, at + len(mark)).end()


def complete_records(line: str) -> list[str]:
    """Texts of the objects in the ``data`` array of the document that ``line`` begins with,
    up to the first damage. Each is read once, so long lines take time in proportion."""
    records: list[str] = []
    try:
        at = _after("{", line, 0)
        while True:
            name, at = _decode(line, at)
            at = _after(":", line, at)
            if name == "data" and line.startswith("[", at):
                at = _after("[", line, at)
                while True:
                    value, end = _decode(line, at)
                    if isinstance(value, dict):
                        records.append(line[at:end])
                    at = _after(",", line, end)
            _, at = _decode(line, at)
            at = _after(",", line, at)
    except (ValueError, RecursionError):
        return records


@F.pandas_udf(T.StringType())
def whole_documents(body: pd.Series) -> pd.Series:
    """The body with only its complete records, in one whole document for each line that has any."""
    def mend(text: str | None) -> str:
        found = [complete_records(line) for line in (text or "").split("\n")]
        return "\n".join('{"data":[' + ",".join(records) + "]}" for records in found if records)

    return body.map(mend)
