"""Validate API responses and convert them to bronze lines with ingestion timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    posexplode,
    substring,
    to_json,
    transform,
    when,
)

from foliolake.functions.columns import prevent_inlining
from foliolake.functions.dates import stamp_text, utc_day
from foliolake.functions.json_text import (
    elements,
    get_variant_field,
    members,
    parse_json_variant,
    protect_numbers,
    restore_numbers,
)
from foliolake.functions.paths import object_key

OK = "ok"
INGESTION_TIME_FIELDS = ("ingested_timestamp", "ingested_date")


def route_responses(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each response's ``declared_shape`` and bronze ``prefix``, null for unregistered datasets.

    The shape defaults to ``list`` for registered datasets that do not declare one.
    """
    routes = registry.select(
        "dataset",
        coalesce("response_shape", lit("list")).alias("declared_shape"),
        "prefix",
    )
    return responses.join(routes, "dataset", "left")


def validate_shapes(routed_responses: DataFrame) -> DataFrame:
    """Validate each routed response, adding its ``verdict`` and, if valid, its ``records`` as maps.

    An array yields its elements under any shape. An object yields itself under shape ``object``
    and its ``items`` array, if it has that key, under shape ``items``. Everything else is an error
    rather than an empty result: ``unregistered``, ``invalid_json``, ``wrong_shape``, or
    ``bad_record`` if any record is not an object.
    """
    payload = col("_value")
    shape = col("declared_shape")
    records = col("_records")
    items = get_variant_field(payload, "items")
    object_records = when(shape == "object", array(payload)).when(
        shape == "items", when(items.isNull(), array()).otherwise(elements(items))
    )
    extracted_records = coalesce(
        elements(payload), when(members(payload).isNotNull(), object_records)
    )
    validation_status = (
        when(col("prefix").isNull(), "unregistered")
        .when(payload.isNull(), "invalid_json")
        .when(records.isNull(), "wrong_shape")
        .when(exists(records, isnull), "bad_record")
        .otherwise(OK)
    )
    return (
        routed_responses.withColumn(
            "_value", prevent_inlining(parse_json_variant(protect_numbers("payload")))
        )
        .withColumn("_records", prevent_inlining(transform(extracted_records, members)))
        .withColumn("verdict", validation_status)
        .withColumn("records", when(col("verdict") == OK, records))
        .drop("_value", "_records")
    )


def summarize_shape_validation(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per distinct response, with its validation status and record count.

    Duplicate deliveries are dropped after validation to avoid shuffling payloads.
    """
    return (
        validate_shapes(route_responses(responses, registry))
        .withColumn("records", array_size("records").cast("bigint"))
        .select(
            "response_id",
            "account_id",
            "dataset",
            "declared_shape",
            "verdict",
            "records",
        )
        .distinct()
    )


def stamp(record: Column, timestamp_text: Column) -> Column:
    """Set a record's ingestion timestamp and date, preserving other fields and explicit nulls."""
    ingestion_values = array(timestamp_text, substring(timestamp_text, 1, 10))
    ingestion_fields = map_from_arrays(
        lit(list(INGESTION_TIME_FIELDS)), ingestion_values.cast("array<variant>")
    )
    return map_concat(
        map_filter(record, lambda name, _: ~name.isin(*INGESTION_TIME_FIELDS)),
        ingestion_fields,
    )


def encode(validated_responses: DataFrame) -> DataFrame:
    """Serialize ``records`` to JSON ``lines``, using ``fetched_at`` as the ingestion time."""

    def serialize_record(record: Column) -> Column:
        return restore_numbers(to_json(stamp(record, col("_stamp"))))

    return (
        validated_responses.withColumn(
            "_stamp", prevent_inlining(stamp_text("fetched_at"))
        )
        .withColumn("lines", transform("records", serialize_record))
        .drop("_stamp", "records")
    )


def bronze_lines(encoded_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one bronze line per record.

    The file name, folder date and ingestion time fields all derive from ``fetched_at``, so they
    stay consistent around midnight and a retry produces the same lines.
    """
    return (
        encoded_responses.select(
            col("response_id").alias("file_id"),
            "account_id",
            "dataset",
            object_key("prefix", "dataset", "fetched_at").alias("file_path"),
            col("fetched_at").alias("landed_at"),
            utc_day("fetched_at").alias("ingested_date"),
            "lines",
        )
        .select("*", posexplode("lines").alias("line_no", "line"))
        .withColumn("line_no", col("line_no") + 1)
        .drop("lines")
    )
