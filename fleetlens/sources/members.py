"""The text of one feed member: whether it is readable, and its records."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd

from fleetlens.schemas import FEED_FIELDS

# Member statuses, as reported to operators.
STATUS_SKIPPED = "skipped"
STATUS_EMPTY = "vazio"
STATUS_INVALID = "json_invalido"
STATUS_NOT_ARRAY = "formato_inesperado"
STATUS_OK = "ok"

RECORDS_DDL = "archive string, member string, pos int, " + ", ".join(f"{f} string" for f in FEED_FIELDS) + ", is_object boolean"
FRAME_RECORDS = 50_000

Record = tuple[str | None, ...]


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text(value: object) -> str | None:
    """A field's value as text: numbers as they are written, nested values as JSON with their numbers quoted."""
    if value is None or isinstance(value, str):
        # A lone surrogate has no encoding; it becomes a question mark.
        return value and value.encode("utf-8", "replace").decode()
    return json.dumps(value)


def read_member(text: str) -> tuple[str, list[Record | None]]:
    """The status of a member's text and, if it is a JSON array, its records; None stands for an element that is no object.

    The whole text must be one JSON value.  Of a repeated key the last value counts.
    """
    if not text.strip(" \t\n\r\f\v"):
        return STATUS_EMPTY, []
    try:
        value = json.loads(text, parse_int=str, parse_float=str, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return STATUS_INVALID, []
    if not isinstance(value, list):
        return STATUS_NOT_ARRAY, []
    return STATUS_OK, [tuple(_text(e.get(f)) for f in FEED_FIELDS) if isinstance(e, dict) else None for e in value]


def record_frames(archive: str, member: str, records: list[Record | None]) -> Iterator[pd.DataFrame]:
    """The records as rows of RECORDS_DDL, in frames of bounded size."""
    none = (None,) * len(FEED_FIELDS)
    for start in range(0, len(records), FRAME_RECORDS):
        some = records[start:start + FRAME_RECORDS]
        frame = pd.DataFrame([r or none for r in some], columns=FEED_FIELDS, dtype=object)
        frame.insert(0, "pos", range(start, start + len(some)))
        yield frame.assign(archive=archive, member=member, is_object=[r is not None for r in some])
