"""Normalise chat records of any known layout into canonical turns.

Datasets represent conversations in many ways: a prompt and a completion, an instruction with an
input, or a message list under one of several field names. A record's schema fingerprint is a hash
of its nested field paths. The first record with a given fingerprint selects the layout matching the
most paths, and that choice is cached for later records. New layouts need only a declarative entry.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from foliolake.llm.batches import with_arrow_columns

CANONICAL_SCHEMA = {
    "fingerprint": "string",
    "layout": "string",
    "turns": "array<struct<role: string, text: string>>",
}

# Bound the per-task cache, since dynamic JSON keys can give every record a distinct fingerprint.
_FINGERPRINT_CACHE_SIZE = 1 << 16


@dataclass(frozen=True)
class Turn:
    """Rule that extracts one turn with a fixed ``role`` from a dotted ``path``.

    Text at the ``extra`` path is appended after a blank line. An ``optional`` turn is skipped if it
    has no text.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def required(self) -> set[str]:
        """Return the field paths a record must contain."""
        return set() if self.optional else {self.path}

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield the turn's role and text."""
        texts = (
            _get_text_at_path(record, path) for path in (self.path, self.extra) if path
        )
        text = "\n\n".join(filter(None, texts))
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class Messages:
    """Rule that extracts one turn per value at ``path``. ``role`` and ``text`` are relative paths.

    ``[]`` in a path selects every element of a list, and an empty path selects the whole record.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required(self) -> set[str]:
        """Return the field paths a record must contain."""
        return {f"{self.path}.{name}".lstrip(".") for name in (self.role, self.text)}

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each message."""
        for message in _get_values_at_path(record, self.path):
            role = _get_text_at_path(message, self.role)
            yield self.aliases.get(role, role), _get_text_at_path(message, self.text)


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM_TURN = Turn("system", "system", optional=True)
_SPEAKER_TO_ROLE = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, Messages("messages[]", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        Messages("conversations[]", "from", "value", _SPEAKER_TO_ROLE),
    ],
    "parts": [
        _SYSTEM_TURN,
        Messages("contents[]", "role", "parts[].text", _SPEAKER_TO_ROLE),
    ],
    "api_log": [
        Messages("request.messages[]", "role", "content"),
        Messages("response.message", "role", "content"),
    ],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "context": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "question": [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
    "prompt": [_SYSTEM_TURN, Turn("user", "prompt")],
    "turn": [Messages("", "role", "text")],
}


def extract_canonical_turns(
    records_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Replace the JSON ``record`` column with the ``CANONICAL_SCHEMA`` columns, keeping the rest.

    Null roles and texts become empty strings. Multipart content is concatenated, and other
    non-string values are serialised as JSON. Ties between layouts resolve to the first one listed.
    Null, malformed and unrecognised records are retained with null ``layout`` and ``turns``.
    """
    layout_cache: dict[str, str | None] = {}

    def convert_record(text: str | None) -> tuple:
        record, paths = _parse_record(text)
        fingerprint = xxhash.xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[fingerprint] = select_layout(paths, layouts)
        if (name := layout_cache[fingerprint]) is None:
            return fingerprint, None, None
        return (
            fingerprint,
            name,
            [turn for rule in layouts[name] for turn in rule.read(record)],
        )

    def convert_batch(texts: pa.Array) -> list[list]:
        return [list(column) for column in zip(*map(convert_record, texts.to_pylist()))]

    return with_arrow_columns(records_df, "record", convert_batch, CANONICAL_SCHEMA)


def count_records_by_layout(canonical_df: DataFrame) -> DataFrame:
    """Count records per fingerprint and layout. A null layout means a new mapping is needed."""
    return canonical_df.groupBy("fingerprint", "layout").agg(
        count("*").alias("records")
    )


def select_layout(paths: set[str], layouts: Layouts) -> str | None:
    """Return the most specific layout whose required paths are all in ``paths``, if any."""
    required = {
        name: {p for rule in layouts[name] for p in rule.required()} for name in layouts
    }
    candidates = (name for name in layouts if required[name] <= paths)
    return max(candidates, key=lambda name: len(required[name]), default=None)


def _parse_record(text: str | None) -> tuple[Any, set[str]]:
    try:
        record = json.loads(text or "null")
        return record, set(_iter_field_paths(record, ""))
    except (ValueError, RecursionError):
        return None, set()


def _iter_field_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield (child_path := f"{path}.{key}" if path else key)
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _get_values_at_path(record: Any, path: str) -> list:
    values = [record]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return [value for value in values if value is not None]


def _get_text_at_path(record: Any, path: str) -> str:
    parts = []
    for value in _get_values_at_path(record, path):
        for part in value if isinstance(value, list) else [value]:
            part = part.get("text", part) if isinstance(part, dict) else part
            parts.append(
                part if isinstance(part, str) else json.dumps(part, ensure_ascii=False)
            )
    # Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode.
    return "".join(parts).encode(errors="replace").decode()
