"""Profile raw records and validate them against the schema that silver expects.

Every report takes bronze lines, from ``Bronze.read`` or ``extract_dataset_lines``, and considers
only those that parse as a single JSON object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    is_variant_null,
    length,
    lit,
    map_entries,
    regexp_count,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from foliolake.functions.coercion import coerce, is_rfc3339, to_date
from foliolake.functions.columns import prevent_inlining, let
from foliolake.functions.json_text import (
    json_number,
    json_schema_signature,
    json_type,
    get_variant_field,
    members,
    parse_json_strict,
    parse_json_variant,
)
from foliolake.operators.daily import ACCOUNT_DAY_KEY
from foliolake.operators.lines import is_record, records
from foliolake.operators.payloads import INGESTION_TIME_FIELDS
from foliolake.schemas import POSITION_FIELDS, SNAPSHOT_SCHEMA

# The declared position schema: allowed JSON types per field, required fields, and fields whose
# string values must be date-times.
DECLARED_TYPES = {
    "instrument": ["object"],
    "instrument.ticker": ["string"],
    "instrument.name": ["string"],
    "instrument.isin": ["string"],
    "instrument.currency": ["string"],
    "createdAt": ["string"],
    "initialFillDate": ["string", "null"],
    "quantity": ["number"],
    "quantityAvailableForTrading": ["number"],
    "averagePrice": ["number"],
    "currentPrice": ["number"],
    "ppl": ["number"],
}
REQUIRED_FIELDS = {
    "instrument",
    "instrument.ticker",
    "instrument.isin",
    "createdAt",
    "quantity",
}
DATE_TIME_FIELDS = {"createdAt", "initialFillDate"}


def find_schema_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and field with a ``missing``, ``type`` or ``format`` violation.

    Nested fields are validated only if their parent is an object. Undeclared fields are allowed.
    """
    field_types = struct(
        *(
            json_type(get_variant_field("record", path)).alias(path)
            for path in DECLARED_TYPES
        )
    )

    def validate_field(path: str) -> Column:
        field_type = col("kinds")[path]
        parent = path.rpartition(".")[0]
        violation = when(~field_type.isin(DECLARED_TYPES[path]), "type")
        if path in REQUIRED_FIELDS:
            is_required = col("kinds")[parent] == "object" if parent else lit(True)
            violation = violation.when(is_required & field_type.isNull(), "missing")
        if path in DATE_TIME_FIELDS:
            is_malformed = ~is_rfc3339(get_variant_field("record", path, "string"))
            violation = violation.when(
                (field_type == "string") & is_malformed, "format"
            )
        return struct(lit(path).alias("field"), violation.alias("violation"))

    return (
        records(lines)
        .withColumn("kinds", prevent_inlining(field_types))
        .select(
            "file_id",
            "line_no",
            "account_id",
            inline(array(*map(validate_field, DECLARED_TYPES))),
        )
        .filter("violation IS NOT NULL")
        .select("file_id", "line_no", "field", "account_id", "violation")
    )


def count_coercion_outcomes(lines: DataFrame) -> DataFrame:
    """Count absent, null, unparsable and parsed values per day and non-string silver column."""

    def classify_coercion(column_name: str) -> Column:
        value = get_variant_field("record", POSITION_FIELDS[column_name])
        coerced = let(
            value.try_cast("string"),
            lambda text: coerce(text, SNAPSHOT_SCHEMA[column_name]),
        )
        outcome = (
            when(coerced.isNotNull(), "parsed")
            .when(value.isNull(), "absent")
            .when(is_variant_null(value), "explicit_null")
            .otherwise("unparsable")
        )
        return struct(lit(column_name).alias("column_name"), outcome.alias("outcome"))

    typed_columns = [
        name for name in POSITION_FIELDS if SNAPSHOT_SCHEMA[name] != "string"
    ]
    outcomes = ("absent", "explicit_null", "unparsable", "parsed")
    return (
        records(lines)
        .select("ingested_date", inline(array(*map(classify_coercion, typed_columns))))
        .groupBy("ingested_date", "column_name")
        .agg(
            count("*").alias("line_count"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
    )


def build_field_inventory(lines: DataFrame) -> DataFrame:
    """List every observed field path and JSON type, at any depth, and whether silver loads it.

    There are few distinct schemas, so records are counted by schema signature and only one sample
    per group is traversed.
    """
    loaded_paths = set(POSITION_FIELDS.values())
    loaded_paths |= {path.partition(".")[0] for path in loaded_paths}
    schema_stats = (
        records(lines)
        .groupBy("account_id", json_schema_signature("record").alias("shape"))
        .agg(
            count("*").alias("lines"),
            F.min("ingested_date").alias("first_seen"),
            F.max("ingested_date").alias("last_seen"),
            any_value("record").alias("example"),
        )
    )
    object_count = regexp_count("shape", lit("OBJECT<"))
    return (
        schema_stats.select(
            "*",
            inline(array_distinct(_extract_field_types(col("example"), object_count))),
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("account_id").alias("accounts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_loaded", col("field_path").isin(sorted(loaded_paths)))
    )


def profile_embedded_date_formats(lines: DataFrame) -> DataFrame:
    """Profile embedded date formats per partition date and count records dated to another day."""
    parsed_record = parse_json_strict("line", "struct<ingested_date: string>")
    raw_date = col("stamp.ingested_date")
    parsed_date = when(
        raw_date.rlike(r"(?s)\A.{10}(\z|[ T].)"), to_date(substring(raw_date, 1, 10))
    )
    date_format = (
        when(raw_date.isNull(), "missing")
        .when(col("day").isNull(), "other")
        .when(length(raw_date) == 10, "date")
        .otherwise("timestamp")
    )
    return (
        lines.withColumn("stamp", prevent_inlining(parsed_record))
        .filter("stamp IS NOT NULL")
        .withColumn("day", parsed_date)
        .withColumn("date_form", date_format)
        .withColumnRenamed("ingested_date", "folder_day")
        .groupBy("folder_day", "date_form")
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_id").alias("files"),
            count_if(col("day") != col("folder_day")).alias("other_day_lines"),
        )
    )


def extract_closing_summary_fields(account_lines: DataFrame) -> DataFrame:
    """Explode each account's latest summary per day into one typed row per field.

    Summaries have no fixed schema, so new fields appear without a code change. File names contain
    the snapshot time, so the latest summary is the last line of the file whose name sorts last.
    """
    file_name = substring_index("file_path", "/", -1)
    closing_summaries = (
        account_lines.filter(is_record(col("line")))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.max(struct(file_name, "file_id", "line_no", "line"))["line"].alias("line")
        )
    )
    fields = members(parse_json_variant("line"))
    value = col("value")
    is_text = col("json_type").isin("string", "boolean")
    return (
        closing_summaries.select(
            *ACCOUNT_DAY_KEY, explode(fields).alias("field", "value")
        )
        .filter(~col("field").isin(*INGESTION_TIME_FIELDS))
        .withColumn("json_type", json_type(value))
        .withColumn("number_value", json_number(value))
        .withColumn("text_value", when(is_text, value.cast("string")))
        .drop("value")
    )


def _extract_field_types(record: Column, max_depth: Column) -> Column:
    """Return each field's path and JSON type, traversing nested objects breadth-first."""
    field_ddl = "field_path: string, json_type: string"
    state_type = f"struct<found: array<struct<{field_ddl}>>, objects: array<struct<{field_ddl}, value: variant>>>"

    def get_children(parent: Column) -> Column:
        return transform(
            map_entries(members(parent["value"])),
            lambda entry: struct(
                concat_ws(".", parent["field_path"], entry["key"]).alias("field_path"),
                json_type(entry["value"]).alias("json_type"),
                entry["value"].alias("value"),
            ),
        )

    def visit_next_level(state: Column, _: Column) -> Column:
        def update_state(children: Column) -> Column:
            fields = transform(children, lambda child: child.dropFields("value"))
            nested_objects = F.filter(
                children, lambda child: child["json_type"] == "object"
            )
            return struct(concat(state["found"], fields), nested_objects).cast(
                state_type
            )

        return let(flatten(transform(state["objects"], get_children)), update_state)

    initial_state = struct(array(), array(struct(lit(None), lit("object"), record)))
    return aggregate(
        array_repeat(lit(0), max_depth),
        initial_state.cast(state_type),
        visit_next_level,
    )["found"]
