"""The hand-kept asset mapping: one multi-line JSON document with an entry per symbol."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    desc,
    explode,
    flatten,
    lit,
    map_keys,
    map_values,
    raise_error,
    size,
    transform,
    when,
)

from foliolake.functions.columns import prevent_inlining, let
from foliolake.functions.json_text import (
    get_variant_field,
    members,
    parse_json_object,
    parse_json_variant,
)

TICKER_FIELD = "broker_ticker"
_ATTRIBUTES = ("name", "sector", "industry", "asset_type")
_INVALID_MAPPING_MESSAGE = (
    "The asset mapping is not a JSON object with an assets object"
)


def parse_mapping_entries(
    documents_df: DataFrame, ticker_field: str = TICKER_FIELD, strict: bool = True
) -> DataFrame:
    """Explode each ``document`` into one row per entry, preserving the other columns.

    If ``strict``, a document that is not a JSON object with an ``assets`` object fails the job.
    Treating it as empty would turn every asset into a placeholder.
    """
    entry_ddl = ", ".join(
        f"`{field}`: string" for field in (ticker_field, *_ATTRIBUTES)
    )
    assets = parse_json_object(
        "document", f"struct<assets: map<string, struct<{entry_ddl}>>>"
    )["assets"]
    on_invalid = raise_error(_INVALID_MAPPING_MESSAGE) if strict else lit(None)
    passthrough_cols = [name for name in documents_df.columns if name != "document"]
    return documents_df.select(
        *passthrough_cols,
        explode(coalesce(assets, on_invalid)).alias("symbol", "entry"),
    ).select(
        *passthrough_cols,
        col("entry")[ticker_field].alias("ticker"),
        "symbol",
        *(f"entry.{field}" for field in _ATTRIBUTES),
        col("entry.asset_type").eqNullSafe("etf").alias("is_etf"),
    )


def get_current_mapping(
    uploads_df: DataFrame, ticker_field: str = TICKER_FIELD
) -> DataFrame:
    """Return the entries of the highest revision, without parsing older documents."""
    latest_df = uploads_df.orderBy(desc("revision")).limit(1)
    return parse_mapping_entries(latest_df.select("document"), ticker_field)


def inspect_documents(
    documents_df: DataFrame, ticker_field: str = TICKER_FIELD
) -> DataFrame:
    """Replace each ``document`` with an ``accepted`` flag and total and incomplete entry counts.

    A document is accepted if at least one entry has the ticker field. An entry is ``incomplete``
    if any expected field is missing. An explicit null does not count as missing.
    """
    entry_fields = col("document")
    expected_fields = lit([ticker_field, *_ATTRIBUTES])
    incomplete_entries = F.filter(
        entry_fields, lambda names: size(array_except(expected_fields, names)) > 0
    )
    return (
        documents_df.withColumn("document", prevent_inlining(_extract_field_names()))
        .withColumn("accepted", array_contains(flatten(entry_fields), ticker_field))
        .withColumn("entries", size(entry_fields).cast("bigint"))
        .withColumn("incomplete", size(incomplete_entries).cast("bigint"))
        .drop("document")
    )


def read_mapping(
    spark: SparkSession, path: str, ticker_field: str = TICKER_FIELD
) -> DataFrame:
    """Read the mapping entries from a JSON file. The file is re-read on every action.

    The job fails if the document has entries but none of them has the ticker field.
    """
    is_ticker_field_missing = let(
        _extract_field_names(),
        lambda entry_fields: (size(entry_fields) > 0)
        & ~array_contains(flatten(entry_fields), ticker_field),
    )
    missing_field_error = raise_error(
        f"No entry of the asset mapping has the field {ticker_field}"
    )
    documents_df = spark.read.text(path, wholetext=True).toDF("document")
    validated_document = when(is_ticker_field_missing, missing_field_error).otherwise(
        col("document")
    )
    return parse_mapping_entries(
        documents_df.select(prevent_inlining(validated_document).alias("document")),
        ticker_field,
    )


def _extract_field_names() -> Column:
    """Return an array of field names for each entry in ``document``."""
    entries = map_values(
        members(get_variant_field(parse_json_variant("document"), "assets"))
    )
    entry_fields = transform(
        entries, lambda entry: coalesce(map_keys(members(entry)), array())
    )
    return coalesce(entry_fields, array())
