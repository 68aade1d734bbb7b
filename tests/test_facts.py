"""Test daily facts against hand-computed values and a pure Python reference on generated rows."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foliolake.days import DayRange
from foliolake.operators.facts import build_facts_for_days, build_position_facts
from tests.builders import at, day, snapshot, snapshots, values


def make_money_fields(cost, profit, fx_impact=None):
    return {
        "total_cost": cost,
        "unrealized_profit_loss": profit,
        "fx_impact": fx_impact,
    }


@pytest.fixture(scope="module")
def history(spark):
    return snapshots(
        spark,
        snapshot("A", 2, 100, 8, **make_money_fields(200, 20, 5)),
        snapshot("A", 2, 110, 16, **make_money_fields(200, 40)),
        snapshot("A", 2, 104, 13, **make_money_fields(200, 28, 6)),
        snapshot("A", 3, None, 8),
        snapshot("A", 3, 120, 13),
        snapshot("A", 3, 121, 16),
        snapshot("A", 3, 999, 16, account_id=2),
        snapshot("ZERO", 2, 0, **make_money_fields(0, 0)),
        snapshot("ZERO", 3, 10, **make_money_fields(0, 10)),
        snapshot("GAP", 2, 50, **make_money_fields(100, 0)),
        snapshot("GAP", 4, 55),
        snapshot("HOLE", 2, 20),
        snapshot("HOLE", 3, None),
        snapshot("HOLE", 4, 22),
        snapshot("UNTIMED", 2, 33, None),
        snapshot("UNTIMED", 2, 35),
        snapshot("TIE", 2, 2, quantity=1),
        snapshot("TIE", 2, 1, quantity=5),
        snapshot(None, 2),
    )


@pytest.fixture(scope="module")
def facts(history):
    rows = build_position_facts(history).filter("account_id = 1").toArrow().to_pylist()
    by_key = {(row["ticker"], row["ingested_date"].day): row for row in rows}
    return lambda ticker, day_of_month, *columns: [
        by_key[ticker, day_of_month][name] for name in columns
    ]


def test_close_uses_last_non_null_value_per_column(facts):
    columns = (
        "open_price",
        "close_price",
        "fx_impact",
        "unrealized_profit_loss_pct",
        "date_id",
    )
    assert facts("A", 2, *columns) == [100, 110, 6, 0.2, 20240302]


def test_open_price_skips_nulls(facts):
    assert facts("A", 3, "open_price", "price_change", "daily_return_pct") == [
        120,
        11,
        0.1,
    ]


def test_first_day_has_null_return(facts):
    assert facts("A", 2, "price_change", "daily_return_pct") == [None, None]


def test_division_by_zero_returns_null_and_break_even_returns_zero(facts):
    columns = ("unrealized_profit_loss_pct", "price_change", "daily_return_pct")
    assert facts("ZERO", 3, *columns) == [None, 10, None]
    assert facts("GAP", 2, "unrealized_profit_loss_pct") == [0]


def test_price_change_is_null_when_previous_close_is_null(facts):
    assert facts("HOLE", 4, "close_price", "price_change") == [22, None]


def test_null_timestamps_sort_last(facts):
    columns = ("open_price", "close_price", "ingested_timestamp")
    assert facts("UNTIMED", 2, *columns) == [35, 33, at(2, 8)]


def test_timestamp_ties_are_broken_by_column_value(facts):
    assert facts("TIE", 2, "open_price", "close_price", "quantity") == [1, 2, 5]


def test_null_tickers_are_excluded(history):
    assert None not in values(build_position_facts(history), "ticker")


@pytest.mark.parametrize(
    ("start", "bridge_gaps", "change"),
    [(2, True, 5), (3, True, 5), (4, True, None), (2, False, None)],
)
def test_gaps_are_bridged_only_within_lookback_window(
    history, start, bridge_gaps, change
):
    facts_df = build_facts_for_days(history, DayRange(day(start), day(4)), bridge_gaps)
    rows = values(facts_df, "ingested_date", "ticker", "price_change")
    assert (day(4), "GAP", change) in rows
    assert rows[0][0] == day(start)


def compute_reference_facts(rows):
    groups = defaultdict(list)
    for row in rows:
        if row["ticker"] is not None:
            groups[row["account_id"], row["ticker"], row["ingested_date"]].append(row)

    def get_ordered_values(group, column):
        non_null_rows = [row for row in group if row[column] is not None]
        non_null_rows.sort(
            key=lambda row: (row["ingested_timestamp"] or at(99), row[column])
        )
        return [row[column] for row in non_null_rows] or [None]

    last_close = {}
    for key, group in sorted(groups.items()):
        prices = get_ordered_values(group, "current_price")
        previous_close = last_close.get(key[:2])
        change = (
            None
            if None in (prices[-1], previous_close)
            else prices[-1] - previous_close
        )
        last_close[key[:2]] = prices[-1]
        yield (
            *key,
            prices[0],
            prices[-1],
            get_ordered_values(group, "quantity")[-1],
            change,
        )


NUMBERS = st.sampled_from([None, -1.0, 0.0, 2.0, 8.0])
ROWS = st.builds(
    snapshot,
    st.sampled_from(["A", "a", None]),
    st.integers(1, 3),
    NUMBERS,
    st.sampled_from([None, 8, 25]),
    account_id=st.integers(1, 2),
    quantity=NUMBERS,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(ROWS, min_size=20, max_size=60))
def test_facts_match_reference_regardless_of_order_and_duplicates(spark, rows):
    facts_df = build_position_facts(snapshots(spark, *reversed(rows), *rows[::3]))
    columns = ("open_price", "close_price", "quantity", "price_change")
    actual = values(facts_df, "account_id", "ticker", "ingested_date", *columns)
    assert actual == list(compute_reference_facts(rows))
