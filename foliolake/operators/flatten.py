"""Flatten bronze position lines into typed silver rows. Flattening requires no shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, regexp_replace, struct, when

from foliolake.functions.coercion import coerce, finite_or_null
from foliolake.functions.columns import prevent_inlining, let
from foliolake.functions.json_text import (
    parse_json_strict,
    parse_json_object,
    parse_json_variant,
)
from foliolake.functions.paths import POSITIONS, folder_day
from foliolake.operators.distribution import repartition_if_small
from foliolake.operators.lines import is_blank, is_record
from foliolake.schemas import (
    POSITION_FIELDS,
    POSITION_RECORD_SCHEMA,
    REJECTED_LINE_SCHEMA,
    SNAPSHOT_SCHEMA,
    NestedSchema,
    to_ddl,
)
from foliolake.sources.bronze import split_lines


def flatten(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into its silver columns or a rejection ``reason``.

    Valid and rejected lines are produced in one pass; ``silver_rows`` and ``get_rejected_lines``
    separate them. Most lines match the declared schema and are parsed once. The rest are reparsed
    with string leaf fields and cast field by field, so quoted numbers are preserved and only invalid
    fields become null. The date always comes from the folder, as dates inside records have drifted.
    """
    record, columns = _build_flatten_expressions()
    return (
        lines.filter(~is_blank(col("line")))
        .withColumn("record", record)
        .select(*columns)
    )


def silver_rows(flattened: DataFrame) -> DataFrame:
    """Return valid rows with their file ID and line number, keeping duplicates and null tickers."""
    return flattened.filter("reason IS NULL").selectExpr(
        "file_id", "line_no", *SNAPSHOT_SCHEMA
    )


def get_rejected_lines(flattened: DataFrame) -> DataFrame:
    """Return the rows rejected by ``flatten``, in the quarantine schema."""
    return flattened.filter("reason IS NOT NULL").select(*REJECTED_LINE_SCHEMA)


def find_unloadable_lines(files: DataFrame) -> DataFrame:
    """Return all non-blank lines under ``positions/`` that cannot be loaded into silver.

    Includes corrupt lines and all lines outside valid date folders, which daily loads never read.
    """
    line = col("line")
    reason = when(col("ingested_date").isNull(), "no_folder_day").when(
        ~is_record(line), _reject_reason()
    )
    position_files = files.filter(col("file_path").startswith(f"{POSITIONS}/"))
    lines = split_lines(
        position_files.withColumn("ingested_date", folder_day("file_path", POSITIONS))
    )
    return (
        repartition_if_small(lines)
        .filter(~is_blank(line))
        .withColumn("reason", prevent_inlining(reason))
        .filter("reason IS NOT NULL")
        .withColumn("line", _strip_trailing_cr())
        .select(*REJECTED_LINE_SCHEMA)
    )


@cache
def _build_flatten_expressions() -> tuple[Column, tuple[Column, ...]]:
    """Build the ``flatten`` expressions. Cached, as this is slower than running a small batch."""
    strict_record = parse_json_strict("line", _struct_type(POSITION_RECORD_SCHEMA))
    string_record = parse_json_object(
        "line", _struct_type(POSITION_RECORD_SCHEMA, leaf_type="string")
    )
    coerced_record = let(
        string_record,
        lambda record: _cast_to_declared_type(record, POSITION_RECORD_SCHEMA),
    )
    is_rejected = isnull("record")
    columns = (
        *map(col, ("file_id", "line_no", "account_id", "ingested_date")),
        *map(_silver_column, POSITION_FIELDS),
        when(is_rejected, _reject_reason()).alias("reason"),
        when(is_rejected, col("file_path")).alias("file_path"),
        when(is_rejected, _strip_trailing_cr()).alias("line"),
    )
    return prevent_inlining(coalesce(strict_record, coerced_record)), columns


def _struct_type(fields: NestedSchema, leaf_type: str | None = None) -> str:
    field_types = {
        name: (
            _struct_type(field, leaf_type)
            if isinstance(field, dict)
            else leaf_type or field
        )
        for name, field in fields.items()
    }
    return f"struct<{to_ddl(field_types)}>"


def _cast_to_declared_type(value: Column, data_type: NestedSchema | str) -> Column:
    """Recursively cast a string, or a struct with string leaf fields, to its declared type."""
    if isinstance(data_type, str):
        return coerce(value, data_type)
    children = (
        _cast_to_declared_type(value[name], child_type).alias(name)
        for name, child_type in data_type.items()
    )
    return when(value.isNotNull(), struct(*children))


def _silver_column(name: str) -> Column:
    value = col(f"record.{POSITION_FIELDS[name]}")
    data_type = SNAPSHOT_SCHEMA[name]
    return (
        finite_or_null(value) if data_type == "double" else coerce(value, data_type)
    ).alias(name)


def _reject_reason() -> Column:
    return when(parse_json_variant("line").isNull(), "invalid_json").otherwise(
        "not_object"
    )


def _strip_trailing_cr() -> Column:
    return regexp_replace("line", r"\r\z", "")
