"""Normalize chat records into canonical turns, detecting their layout by schema fingerprint."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, posexplode
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_hexdigest

_MAX_CACHED_FINGERPRINTS = 100_000
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS_TYPE}
)


@dataclass(frozen=True)
class TurnMapping:
    """Maps record fields to turns. Paths are dot-separated, and ``[]`` iterates over a list.

    Each object at ``each`` (by default the record itself) produces one turn. Its role is ``role``,
    or the value at ``role_path``. Its text is the values at ``text``, joined by blank lines.
    A turn with a fixed role is skipped if none of its text fields are present.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_path: str | None = None
    each: str = ""


@dataclass(frozen=True)
class Layout:
    """Turn mappings for records that contain every field path in ``needs``."""

    name: str
    needs: tuple[str, ...]
    turns: tuple[TurnMapping, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def convert(self, record: dict) -> Iterator[tuple[str, str]]:
        """Yield the record's turns as (role, text) pairs."""
        for turn in self.turns:
            for source in _get_values_at_path(record, turn.each):
                parts = [
                    _text(value)
                    for path in turn.text
                    for value in _get_values_at_path(source, path)
                ]
                if parts or turn.role is None:
                    role = turn.role or "".join(
                        map(_text, _get_values_at_path(source, turn.role_path))
                    )
                    yield self.roles.get(role, role), "\n\n".join(filter(None, parts))


_SYSTEM_TURN = TurnMapping(("system",), "system")

# Common layouts of public chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role",),
        (
            _SYSTEM_TURN,
            TurnMapping(
                ("content", "content[].text"), role_path="role", each="messages[]"
            ),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            TurnMapping(("value",), role_path="from", each="conversations[]"),
        ),
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_TURN,
            TurnMapping(("instruction", "input", "context"), "user"),
            TurnMapping(("output", "response"), "assistant"),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_TURN,
            TurnMapping(("prompt",), "user"),
            TurnMapping(("completion", "response"), "assistant"),
        ),
    ),
    Layout(
        "question",
        ("question", "answer"),
        (
            _SYSTEM_TURN,
            TurnMapping(("question",), "user"),
            TurnMapping(("answer",), "assistant"),
        ),
    ),
    Layout("turn", ("role",), (TurnMapping(("text", "content"), role_path="role"),)),
)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Return the paths of all scalar values in a parsed record, including nulls."""
    if isinstance(value, dict):
        prefix = path and f"{path}."
        child_paths = (field_paths(item, prefix + name) for name, item in value.items())
    elif isinstance(value, list):
        child_paths = (field_paths(item, f"{path}[]") for item in value)
    else:
        return {path}
    return set().union(*child_paths)


def convert_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert each JSON ``record`` to canonical turns.

    Returns one row per input row, with ``conv_id``, ``position``, ``fingerprint``, ``layout`` and
    ``turns``. Other columns are ignored.

    The fingerprint is a hash of the record's sorted field paths, so it is independent of values,
    key order and list lengths. Layout detection is cached per fingerprint. Group by it to see
    which schemas a corpus contains and which still need a mapping.

    A record with no matching layout has a null layout and no turns. If the record is null or not
    a JSON object, its fingerprint is also null. Null roles and texts become empty strings, and
    numbers are converted to strings.
    """

    @arrow_udf(from_arrow_type(_CONVERTED_TYPE))
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, Layout | None] = {}
        for batch in batches:
            if len(layout_cache) > _MAX_CACHED_FINGERPRINTS:
                layout_cache.clear()
            rows = [
                _convert_record(text.as_py(), layouts, layout_cache) for text in batch
            ]
            yield pa.array(rows, _CONVERTED_TYPE)

    converted_col = convert_batches(make_valid_utf8("record")).alias("found")
    return records.select("conv_id", "position", converted_col).select(
        "conv_id", "position", "found.*"
    )


def explode_turns(converted: DataFrame) -> DataFrame:
    """Return a row per turn: ``conv_id``, record ``position``, turn index ``step``, role and text."""
    turns = converted.select(
        "conv_id", "position", posexplode("turns").alias("step", "turn")
    )
    return turns.select("conv_id", "position", "step", "turn.*")


def _convert_record(
    text: str | None, layouts: Sequence[Layout], layout_cache: dict
) -> tuple:
    try:
        record = json.loads(text or "")
        paths = field_paths(record)
    except (ValueError, RecursionError):
        record = None
    if not isinstance(record, dict):
        return None, None, []
    fingerprint = xxh3_128_hexdigest(json.dumps(sorted(paths)).encode())
    if fingerprint not in layout_cache:
        layout_cache[fingerprint] = next(
            (candidate for candidate in layouts if paths.issuperset(candidate.needs)),
            None,
        )
    if layout := layout_cache[fingerprint]:
        return fingerprint, layout.name, list(layout.convert(record))
    return fingerprint, None, []


def _get_values_at_path(source: Any, path: str) -> list:
    values = [source]
    for segment in filter(None, path.split(".")):
        name = segment.removesuffix("[]")
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        if name != segment:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _text(value: Any) -> str:
    if isinstance(value, str):
        # JSON allows lone surrogates, which can't be encoded as UTF-8.
        return value.encode(errors="replace").decode()
    return "" if value is None or isinstance(value, dict | list) else json.dumps(value)
