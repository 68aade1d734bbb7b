"""Unit tests for column expressions. The malformed strings are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, expr, lit, to_json

from foliolake.functions import coercion, dates, json_text, paths
from foliolake.functions.growth import solve_growth_factor
from tests.builders import at, day, make_df


@pytest.fixture
def check(foreign_spark):
    """Assert that a function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, data_type="string"):
        df = make_df(foreign_spark, {"value": data_type}, [(value,) for value in cases])
        results = df.select(function(col("value"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_to_double_parses_only_finite_decimals(check):
    valid = {"2.5": 2.5, " 3 ": 3.0, "+1e2": 100.0, "-.5": -0.5, "7.": 7.0}
    invalid = [
        "",
        "abc",
        "NaN",
        "Infinity",
        "12d",
        "1f",
        "0x10",
        "1,204.50",
        "1e999",
        "1\n",
    ]
    check(coercion.to_double, valid | dict.fromkeys([*invalid, None]))


def test_to_timestamp_parses_mixed_formats_in_utc(check):
    valid = {
        "2024-03-05T10:00:00.000+02:00": at(5, 8),
        "2024-03-05 08:00:00+00:00": at(5, 8),
        "2024-03-05T08:00:00Z": at(5, 8),
        "2024-03-05 08:00:00": at(5, 8),
        "2024-03-05T08:00Z": at(5, 8),
        "2024-03-05T10:00+02:00": at(5, 8),
        "2024-03-05 08:00": at(5, 8),
        "2024-03-05 08:00:00.250113+00:00": at(5, 8).replace(microsecond=250113),
    }
    invalid = [
        "junk",
        "2024",
        "2024-03-05",
        "2024-02-30T10:00:00Z",
        "2024-03-05 24:00:00",
    ]
    check(coercion.to_timestamp, valid | dict.fromkeys([*invalid, "now", None]))


def test_to_date_parses_only_valid_iso_dates(check):
    invalid = [
        "2023-02-29",
        "2024-3-5",
        " 2024-03-05",
        "2024-03-05T00",
        "0000-01-01",
        None,
    ]
    check(coercion.to_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_rfc3339_requires_t_separator_and_offset(check):
    invalid = ["2024-03-05 08:00:00Z", "2024-03-05T08:00:00", "2024-02-30T08:00:00Z"]
    invalid += ["2024-03-05T08:00Z"]
    valid = {"2024-03-05T08:00:00.5-03:30": True}
    check(coercion.is_rfc3339, valid | dict.fromkeys(invalid, False))


def test_json_parsing_requires_exactly_one_value(check):
    valid = {
        " {} ": "object",
        "[1]": "array",
        '"a"': "string",
        "1e3": "number",
        "null": "null",
    }
    invalid = [
        "",
        " ",
        "{",
        '{"a": 1} x',
        "{}{}",
        "{'a': 1}",
        "NaN",
        "1, 2",
        '{}, "seal": 1}',
    ]
    check(
        lambda text: json_text.json_type(json_text.parse_json_variant(text)),
        valid | {"false": "boolean"} | dict.fromkeys([*invalid, None]),
    )


def test_json_parsing_rejects_trailing_members(check):
    suffixes = [
        ', "b": 2',
        ', "value": {"a": 2}',
        ", null",
        ', {}], "b": [2',
        ", null]}",
    ]
    texts = ['{"a": 1}' + suffix for suffix in suffixes]
    check(
        lambda text: json_text.parse_json_variant(text).cast("string"),
        dict.fromkeys(texts),
    )
    check(
        lambda text: json_text.parse_json_strict(text, "struct<a: int>"),
        dict.fromkeys(texts),
    )


def test_json_parsing_rejects_input_that_closes_internal_wrapper(check):
    suffixes = [
        ',null],"x":[1',
        ',null],"sealed":true} junk',
        '],"pair":[{"a":2}',
        ",{}]} junk",
    ]
    texts = ['{"a":1}' + suffix for suffix in suffixes]
    check(
        lambda text: json_text.parse_json_variant(text).cast("string"),
        dict.fromkeys(texts),
    )
    check(
        lambda text: json_text.parse_json_strict(text, "struct<a: int>"),
        dict.fromkeys(texts),
    )
    check(json_text.is_object, dict.fromkeys(texts, False))


def test_protected_numbers_round_trip_through_variant_and_malformed_json_stays_invalid(
    check,
):
    def round_trip(text):
        variant = json_text.parse_json_variant(json_text.protect_numbers(text))
        return json_text.restore_numbers(to_json(variant))

    large_json = '["' + "\\n" * 50_000 + '",' + "1," * 50_000 + "1e400]"
    valid = [
        "[1e400,-2E-400]",
        f'{{"a":{"9" * 42}}}',
        r'["1e4, \" 2e4]",3e4]',
        large_json,
    ]
    invalid = ["{1e400: 1}", "[01e4]", "[1e4.5]", "[+1e4]", "[1.e4]", '["a"1e4]']
    check(round_trip, {text: text for text in valid} | dict.fromkeys(invalid))


def test_quoted_numbers_are_not_json_numbers(check):
    cases = {"2": 2.0, "2.5": 2.5, '"2.5"': None, "true": None, "1e999": None}
    check(lambda text: json_text.json_number(json_text.parse_json_variant(text)), cases)


def test_schema_signatures_ignore_values_but_not_names_or_types(spark):
    same_schema = [
        '{"a": 1, "b": "x"}',
        '{"b": "", "a": 12.50}',
        '{"a": 1e300, "b": "y"}',
    ]
    other_schemas = [
        '{"a": "1", "b": "x"}',
        '{"a: BIGINT": 1}',
        '{"a: DOUBLE": 1}',
        '{"a": 1}',
    ]
    df = make_df(
        spark, {"text": "string"}, [(text,) for text in same_schema + other_schemas]
    )
    signatures = df.select(
        json_text.json_schema_signature(json_text.parse_json_variant("text"))
    ).collect()
    assert len(set(signatures[: len(same_schema)])) == 1
    assert len(set(signatures)) == 1 + len(other_schemas)


def test_folder_day_accepts_only_supported_partition_layouts(check):
    valid = ["positions/2024/03/05/a.json", "positions/ingested_date=2024-03-05/a.json"]
    invalid = [
        "positions/2024/02/30/a.json",
        "positions/2024/3/5/a.json",
        "positions/2024/03/05/old/a.json",
        "account/2024/03/05/a.json",
        "dead-letters/positions/2024/03/05/a.json",
    ]
    cases = dict.fromkeys(valid, day(5)) | dict.fromkeys(invalid)
    check(lambda path: paths.folder_day(path, "positions"), cases)


def test_object_keys_timestamps_and_dates_use_utc(check):
    end_of_day = datetime(2024, 3, 5, 23, 59, 59, 250, UTC)
    check(
        lambda timestamp: paths.object_key(lit("raw/"), lit("account"), timestamp),
        {end_of_day: "raw/2024/03/05/account_20240305T235959.json"},
        "timestamp",
    )
    timestamp_cases = {
        end_of_day: "2024-03-05 23:59:59.000250+00:00",
        at(6): "2024-03-06 00:00:00+00:00",
    }
    check(dates.stamp_text, timestamp_cases, "timestamp")
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, UTC)
    date_cases = {
        end_of_day: day(5),
        at(6): day(6),
        before_epoch: date(1969, 12, 31),
        None: None,
    }
    check(dates.utc_day, date_cases, "timestamp")


def test_date_sequence_returns_null_for_reversed_range(check):
    cases = {day(1): [day(1), day(2)], day(2): [day(2)], day(3): None}
    check(lambda start: dates.date_sequence(start, lit(day(2))), cases, "date")


@pytest.mark.parametrize(
    ("deposits", "wealth", "expected"),
    [
        ([(100, 2)], 121, 1.1),
        ([(100, 2), (50, 1), (7, 0)], 57, 0.5),
        ([(1e-3, 3650), (1e6, 1)], 1e-3 * 1.01**3650 + 1.01e6, 1.01),
        ([(100, 0)], 100, None),
        ([(100, 5), (30, 0)], 30, None),
    ],
)
def test_solve_growth_factor(spark, deposits, wealth, expected):
    cash_flows = (
        expr(f"struct({amount}D AS amount, {age} AS age)") for amount, age in deposits
    )
    growth_df = spark.range(1).select(
        solve_growth_factor(array(*cash_flows), lit(float(wealth)))
    )
    assert growth_df.first()[0] == (
        None if expected is None else pytest.approx(expected, rel=1e-12)
    )
