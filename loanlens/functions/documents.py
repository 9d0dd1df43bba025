"""Strict JSON parsing built on ``from_json``.

On its own, ``from_json`` tolerates some malformed input, ignores trailing content, and parses
``2`` and ``"2"`` to the same string. Request and payload validation must detect these cases, so
these expressions add the missing checks. For duplicate keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    concat,
    from_json,
    get,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loanlens.functions.parsing import padded_pattern

_CORRUPT_RECORD_COLUMN = "damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Prepended to every JSON string before parsing, so that a parsed value's first character
# still identifies its JSON type.
_TAG = " "
_SENTINEL_FIELD = "seal"


def parse_json_object(text: Column, names: Sequence[str]) -> Column:
    """Parse the named members into a struct; null unless ``text`` is a single valid JSON object.

    Extract the members with ``as_string``, ``as_number``, ``as_array`` and ``as_object``.
    """
    # A tag after a closing quote is just whitespace, so only escaped quotes need the slower regex.
    after_every_quote = replace(text, lit('"'), lit(f'"{_TAG}'))
    after_opening_quotes = regexp_replace(
        text, f'"({_STRING_TAIL_PATTERN})', f'"{_TAG}$1'
    )
    tagged = when(text.contains('\\"'), after_opening_quotes).otherwise(
        after_every_quote
    )
    members = _parse_strict(
        tagged,
        _string_struct_schema([*_tag_names(names), _SENTINEL_FIELD]),
        _sentinel_hash(text),
    )
    return members.cast(_string_struct_schema([*names, f"_{_SENTINEL_FIELD}"]))


def as_string(member: Column) -> Column:
    """Return a member's value if it is a JSON string, otherwise null."""
    return when(member.startswith(_TAG), substr(member, lit(2)))


def as_number(member: Column, allow_quoted: bool = False) -> Column:
    """Return a finite JSON number as a double, else null. ``allow_quoted`` accepts ``"2"`` too."""
    is_castable = ~member.startswith(_TAG)
    if allow_quoted:
        is_castable |= member.rlike(padded_pattern(_NUMBER_PATTERN))
    number = when(is_castable, member).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def as_array(member: Column) -> Column:
    """Parse a JSON array into elements that the ``as_*`` functions accept; null for non-arrays."""
    return from_json(when(member.startswith("["), member), "array<string>")


def as_object(member: Column, names: Sequence[str]) -> Column:
    """Parse the named members of a nested JSON object; all are null for non-objects."""
    members = from_json(
        when(member.startswith("{"), member), _string_struct_schema(_tag_names(names))
    )
    return members.cast(_string_struct_schema(names))


def read_text_map(text: Column) -> Column:
    """Parse all members into a string map; null unless ``text`` is a single valid JSON object.

    Strings are unquoted, JSON null becomes null, and other values are returned as JSON text.
    """
    has_float = text.rlike(r":\s*+-?[0-9]++[.eE]")

    def normalize_map(members: Column) -> Column:
        keys = map_keys(members)
        values = map_values(members)
        return (
            when(
                has_float, _map_keep_last(keys, _preserve_number_literals(values, text))
            )
            .when(size(array_distinct(keys)) < size(keys), _map_keep_last(keys, values))
            .otherwise(members)
        )

    return _let(
        _parse_strict(text, "map<string, string>", _sentinel_hash(text)), normalize_map
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _parse_strict(text: Column, object_type: str, sentinel: Column) -> Column:
    """Parse a JSON object, returning null if it is malformed or has trailing content.

    The text is parsed in an array between two objects holding ``sentinel``, a hash of the document.
    They are first and third only if the text is one value, as no document can contain its own hash.
    """
    sentinel_json = concat(lit(f'{{"{_SENTINEL_FIELD}":'), sentinel, lit("}"))
    wrapped_json = concat(
        lit('{"items":['),
        sentinel_json,
        lit(","),
        text,
        lit(","),
        sentinel_json,
        lit("]}"),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        opening, document, closing = (get(parsed["items"], index) for index in range(3))
        is_valid = (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (opening[_SENTINEL_FIELD] == sentinel)
            & (closing[_SENTINEL_FIELD] == sentinel)
        )
        return when(is_valid, document)

    schema = f"items array<{object_type}>, {_CORRUPT_RECORD_COLUMN} string"
    return _let(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def _sentinel_hash(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _preserve_number_literals(values: Column, text: Column) -> Column:
    """Restore an object's numeric values to their original literals in ``text``.

    The parser reformats decimals as doubles, which turns 12345678.50 into 1.23456785E7. To avoid
    this, the text is parsed again with its numbers quoted.
    """
    quoted = regexp_replace(
        text,
        rf'\G((?:"{_STRING_TAIL_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})',
        '$1"$2"',
    )
    literals = map_values(from_json(quoted, "map<string, string>"))
    return zip_with(
        values, literals, lambda v, s: when(v.rlike(r"\A[\[{]"), v).otherwise(s)
    )


def _map_keep_last(keys: Column, values: Column) -> Column:
    """Build a map, keeping the last value for each duplicate key."""

    def is_last(_: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), get(keys, index))

    return map_from_entries(F.filter(arrays_zip(keys, values), is_last))


def _tag_names(names: Sequence[str]) -> list[str]:
    return [_TAG + name for name in names]


def _string_struct_schema(names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"
