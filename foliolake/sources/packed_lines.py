"""The bronze format for packing raw lines from many files into one JSON Lines file.

Records keep their original text, so any JSON reader sees their fields at the top level. The only
addition is a leading ``_origin`` field with source metadata, delimited by a tab::

    {"_origin":{"file_id":7,"line_no":1,...}<TAB>,"instrument": {"ticker": "AAA"}, "quantity": 2}

Any other line, blank or corrupt, is stored as a string in ``_origin.line``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    instr,
    length,
    lit,
    nullif,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from foliolake.functions.columns import prevent_inlining
from foliolake.functions.json_text import is_object
from foliolake.schemas import BRONZE_LINE_SCHEMA, to_ddl

_PACKED_LINE_PREFIX = '{"_origin":'
_SOURCE_COLUMNS = [name for name in BRONZE_LINE_SCHEMA if name != "line"]
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


def pack(lines_df: DataFrame) -> Column:
    """Return an expression that serializes ``BRONZE_LINE_SCHEMA`` rows to the packed format.

    Records are identified by the ``is_record`` column if present, otherwise by parsing each line.
    """
    return _build_pack_expr("is_record" in lines_df.columns)


def unpack(packed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each packed ``value`` into ``BRONZE_LINE_SCHEMA`` columns, restoring the raw line."""
    origin, columns = _build_unpack_exprs()
    return packed_df.withColumn("origin", origin).select(*columns, *passthrough_cols)


def unpack_first_lines(packed_df: DataFrame) -> DataFrame:
    """Unpack only the first line of each source file, without parsing the rest."""
    header = substring_index("value", "\t", 1)
    return unpack(packed_df.filter(header.rlike('"line_no":1[,}]'))).filter(
        "line_no = 1"
    )


@cache
def _build_pack_expr(is_marked: bool) -> Column:
    line = col("line")

    def build_header(extra_field: Column) -> Column:
        return concat(
            lit(_PACKED_LINE_PREFIX),
            to_json(struct(*_SOURCE_COLUMNS, extra_field), _JSON_OPTIONS),
            lit("\t"),
        )

    indent = nullif(substring_index(line, "{", 1), lit("")).alias("indent")
    separator = when(line.rlike(r"\A\s*\{\s*\}"), " ").otherwise(",")
    packed_record = concat(
        build_header(indent), separator, substr(line, instr(line, "{") + 1)
    )
    is_record = col("is_record") if is_marked else is_object(line)
    return when(is_record, packed_record).otherwise(
        concat(build_header(line), lit("}"))
    )


@cache
def _build_unpack_exprs() -> tuple[Column, tuple[Column, ...]]:
    header = substring_index("value", "\t", 1)
    schema = to_ddl(BRONZE_LINE_SCHEMA | {"indent": "string"})
    origin = from_json(
        substring_index(header, _PACKED_LINE_PREFIX, -1), schema, _JSON_OPTIONS
    )
    record_body = substr("value", length(header) + 3)
    line = coalesce(
        "origin.line", concat_ws("", "origin.indent", lit("{"), record_body)
    )
    source_cols = (col(f"origin.{name}") for name in _SOURCE_COLUMNS)
    return prevent_inlining(origin), (*source_cols, line.alias("line"))
