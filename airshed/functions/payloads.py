"""Strict parsing of provider JSON against declared schemas.

``from_json`` alone is too permissive for raw payloads: it ignores trailing content and may return
partial results for malformed JSON. These parsers return null unless the whole document is valid
JSON, while a type mismatch nulls only the affected field. Documents that match the schema are
parsed once; only those with errors need a second pass.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

from airshed.functions.columns import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomly generated so that a payload can't spoof it.
_SENTINEL = f"seal_{uuid4().hex}"


def _parse_with_sentinel(
    text: Column, schema: str, sentinel_json: str, unwrap: Callable[..., Column]
) -> Column:
    """Parse ``text`` inside a two-element array that must end with ``sentinel_json``.

    This detects trailing content: extra values change the array's size, and closing the array
    early drops the sentinel.
    """

    def validate_and_unwrap(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        return when(
            parsed["fault"].isNull() & (size(items) == 2), unwrap(items[0], items[1])
        )

    envelope = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    parsed = from_json(
        envelope, f"{_SENTINEL} ARRAY<{schema}>, fault STRING", _STRICT_JSON_OPTIONS
    )
    return let(parsed, validate_and_unwrap)


def _parse_strict_object(text: Column, fields: str) -> Column:
    """Parse a JSON object into a struct. Return null if malformed or if any type mismatches."""

    def unwrap(value: Column, sentinel: Column) -> Column:
        return when(sentinel[_SENTINEL], value.dropFields(_SENTINEL))

    return _parse_with_sentinel(
        text,
        f"STRUCT<{fields}, {_SENTINEL}: BOOLEAN>",
        f'{{"{_SENTINEL}":true}}',
        unwrap,
    )


def parse_array(text: Column) -> Column:
    """Parse a single valid JSON array into an array of strings. Any other input returns null."""

    def unwrap(value: Column, sentinel: Column) -> Column:
        return when(get(sentinel, 0) == _SENTINEL, value)

    return _parse_with_sentinel(text, "ARRAY<STRING>", f'["{_SENTINEL}"]', unwrap)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a single valid JSON object. The result is never null."""
    return _parse_strict_object(text, "any: STRING").isNotNull()


def parse_object(text: Column, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields``, setting fields of the wrong type to null.

    The result is null if ``text`` is not a valid JSON object.
    """
    permissive_result = when(
        is_json_object(text), from_json(text, fields, _STRICT_JSON_OPTIONS)
    )
    return coalesce(_parse_strict_object(text, fields), permissive_result)


def parse_listing(
    text: Column, array_field: str, item_fields: str, *string_fields: str
) -> Column:
    """Parse a JSON object with an array of items and top-level ``string_fields`` into a struct.

    Invalid items keep their position in the array, with null values. The result is null if
    ``text`` is not a valid JSON object or if ``array_field`` holds a non-array value.
    """

    def parse_with_item_type(item_type: str) -> Column:
        fields = [
            f"{array_field}: ARRAY<{item_type}>",
            *(f"{name}: STRING" for name in string_fields),
        ]
        return _parse_strict_object(text, ", ".join(fields))

    def parse_items(raw: Column) -> Column:
        items = transform(
            raw[array_field],
            lambda item: from_json(item, item_fields, _STRICT_JSON_OPTIONS),
        )
        return raw.withField(array_field, items)

    per_item_fallback = let(parse_with_item_type("STRING"), parse_items)
    return coalesce(parse_with_item_type(f"STRUCT<{item_fields}>"), per_item_fallback)
