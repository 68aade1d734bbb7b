"""Strict JSON parsing.

Spark's parsers stop after the first value, so ``{"a": 1} oops`` or two concatenated records would
parse and silently lose their trailing content. Here the text is parsed inside a wrapper,
``{MARKER: [TEXT, {MARKER: true}]}``, whose array must contain exactly those two elements. The
marker is a random key, so the input cannot close the wrapper early and spoof the sentinel element.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_variant_get,
    when,
)

from foliolake.functions.coercion import finite_or_null
from foliolake.functions.columns import ColumnOrName, as_column, let

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_NUMBER_MARKER = f"seal_{uuid.uuid4().hex[:16]}"

# Captures the text since the last match, skipping over strings, then a number a variant would round.
_INEXACT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|[\d.-]{1,38}+(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

# Maps Spark type name prefixes to JSON type names. All other types are numbers.
_JSON_TYPES = {
    "OBJE": "object",
    "ARRA": "array",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
}


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as a variant or struct; null unless it is one JSON value matching the type."""
    is_variant = data_type == "variant"

    def unwrap(parsed: Column) -> Column:
        pair = parsed[_NUMBER_MARKER]
        value, sentinel = get(pair, 0), get(pair, 1)
        has_sentinel = (
            get_variant_field(sentinel, _NUMBER_MARKER, "boolean")
            if is_variant
            else sentinel[_NUMBER_MARKER]
        )
        is_single_value = (
            parsed["error"].isNull() & (array_size(pair) == 2) & has_sentinel
        )
        return when(
            is_single_value, value if is_variant else value.dropFields(_NUMBER_MARKER)
        )

    wrapped = concat(
        lit(f'{{"{_NUMBER_MARKER}":['), text, lit(f',{{"{_NUMBER_MARKER}":true}}]}}')
    )
    element_type = (
        data_type
        if is_variant
        else f"{data_type.removesuffix('>')}, {_NUMBER_MARKER}: boolean>"
    )
    schema = f"{_NUMBER_MARKER} array<{element_type}>, error string"
    return let(from_json(wrapped, schema, _STRICT_JSON), unwrap)


def protect_numbers(text: ColumnOrName) -> Column:
    """Encode JSON numbers that have an exponent or too many digits as marker-prefixed strings.

    This avoids precision loss in a variant. Use ``restore_numbers`` to reverse the encoding.
    """
    return regexp_replace(text, _INEXACT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(text: ColumnOrName) -> Column:
    """Restore the numbers encoded by ``protect_numbers`` to their original JSON literals."""
    return regexp_replace(text, f'"{_NUMBER_MARKER}([^"]+)"', "$1")


def parse_json_variant(text: ColumnOrName) -> Column:
    """Parse ``text`` as a variant, returning SQL null unless it is exactly one JSON value."""
    return parse_json_strict(text, "variant")


def parse_json_object(text: ColumnOrName, struct_type: str) -> Column:
    """Parse ``text`` as ``struct_type``, returning null unless it is exactly one JSON object.

    A field that cannot be cast to its declared type becomes null without affecting other fields.
    """
    return parse_json_variant(text).try_cast(struct_type)


def is_object(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one valid JSON object, without materializing its fields."""
    return parse_json_strict(text, "struct<_: string>").isNotNull()


def get_variant_field(
    value: ColumnOrName, path: str, data_type: str = "variant"
) -> Column:
    """Return the variant field at a dotted ``path``, or SQL null if it or a parent is missing."""
    return try_variant_get(value, f"$.{path}", data_type)


def members(value: ColumnOrName) -> Column:
    """Return a JSON object's members as a map of variants, or null for any other value."""
    return as_column(value).try_cast("map<string, variant>")


def elements(value: ColumnOrName) -> Column:
    """Return a JSON array's elements as variants, or null for any other value."""
    return as_column(value).try_cast("array<variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: object, array, string, number, boolean or null; SQL null if missing."""
    value = as_column(value)
    type_names = create_map(
        *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    mapped_type = try_element_at(type_names, substring(schema_of_variant(value), 1, 4))
    return when(value.isNotNull(), coalesce(mapped_type, lit("number")))


def json_number(value: ColumnOrName) -> Column:
    """Return a JSON number as a double, or null for anything else, including quoted numbers."""
    return when(
        json_type(value) == "number",
        finite_or_null(as_column(value).try_cast("double")),
    )


def json_schema_signature(value: ColumnOrName) -> Column:
    """Return a schema signature that values share only if their fields and JSON types match."""
    # Strip Spark's width-specific numeric types. Backticked names are matched only to preserve them.
    numeric_type_pattern = r"(`[^`]*`)|: (?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"
    return regexp_replace(
        schema_of_variant(as_column(value)), numeric_type_pattern, "$1"
    )
