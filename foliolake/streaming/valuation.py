"""Streaming account valuation and reconciliation of positions against broker-reported totals."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    forall,
    lit,
    max_by,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from foliolake.concurrency import run_concurrently
from foliolake.functions.columns import prevent_inlining, let
from foliolake.functions.json_text import (
    elements,
    json_number,
    get_variant_field,
    members,
    parse_json_variant,
)
from foliolake.functions.paths import ACCOUNT, POSITIONS
from foliolake.operators.current import to_current_positions, newest_positions
from foliolake.operators.daily import POSITION_KEY
from foliolake.schemas import CURRENT_POSITION_SCHEMA, MONEY_TOLERANCE
from foliolake.sources.lake import Lake
from foliolake.sources.scratch import materialize
from foliolake.streaming.changes import ChangeTable
from foliolake.streaming.runner import Runner

ACCOUNT_VALUE_SCHEMA = {
    "account_id": "bigint",
    "as_of": "timestamp",
    "positions": "bigint",
    "current_value": "double",
    "total_cost": "double",
    "unrealized_profit_loss": "double",
}
SUMMARY_MATCH_SCHEMA = {
    "run_id": "bigint",
    "account_id": "bigint",
    "summary_value": "double",
    "positions_value": "double",
    "status": "string",
}

_RUN_KEYS = ["run_id", "account_id"]
_DATASET_BY_SIDE = {"summary": ACCOUNT, "positions": POSITIONS}


def get_value_table(lake: Lake) -> ChangeTable:
    """Return the account value table, with one row per account from its latest snapshot."""
    return ChangeTable(
        lake.account_table("account_values", ACCOUNT_VALUE_SCHEMA), ["account_id"]
    )


def get_match_table(lake: Lake) -> ChangeTable:
    """Return the reconciliation table: one row per run and account, with both response IDs used."""
    schema = SUMMARY_MATCH_SCHEMA | {
        f"{side}_id": "bigint" for side in _DATASET_BY_SIDE
    }
    return ChangeTable(
        replace(lake.account_table("run_matches", schema), sort_by=_RUN_KEYS), _RUN_KEYS
    )


def start_account_values(
    lake: Lake, snapshots: DataFrame, runner: Runner
) -> StreamingQuery:
    """Start a streaming query that updates account values from snapshot rows.

    State holds only the positions in each account's latest snapshot. Further rows of that snapshot
    are merged in, a newer snapshot replaces it entirely, and older snapshots are ignored.
    """
    state_table = ChangeTable(
        lake.account_table("state/newest_positions", CURRENT_POSITION_SCHEMA),
        POSITION_KEY,
    )
    sum_columns = [
        name
        for name, data_type in ACCOUNT_VALUE_SCHEMA.items()
        if data_type == "double"
    ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = to_current_positions(batch_df)
        existing_df = materialize(state_table.read(incoming_df.select("account_id")))
        latest_df = materialize(newest_positions(existing_df.unionByName(incoming_df)))
        totals_df = latest_df.groupBy("account_id", "as_of").agg(
            count("*").alias("positions"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        run_concurrently(
            lake.spark,
            lambda: state_table.exchange(existing_df, latest_df),
            lambda: get_value_table(lake).upsert(totals_df),
        )

    return runner.start(snapshots, process_batch)


def start_summary_matches(
    lake: Lake, responses: DataFrame, runner: Runner
) -> StreamingQuery:
    """Start a streaming query that reconciles each run's account summary with its positions.

    Each payload is reduced to one number before the shuffle, and the table is the only state. A
    run's status is ``no_summary`` or ``no_positions`` until the missing side arrives, however late.
    """
    match_table = get_match_table(lake)
    summary_value = col("summary_value")
    positions_value = col("positions_value")
    status = (
        when(summary_value.isNull(), "no_summary")
        .when(positions_value.isNull(), "no_positions")
        .when(F.abs(summary_value - positions_value) < MONEY_TOLERANCE, "match")
        .otherwise("mismatch")
    )
    pivot_exprs, latest_aggs = [], []
    for side, dataset in _DATASET_BY_SIDE.items():
        for name, source in ((f"{side}_id", "response_id"), (f"{side}_value", "value")):
            pivot_exprs.append(when(col("dataset") == dataset, col(source)).alias(name))
            latest_aggs.append(max_by(name, f"{side}_id").alias(name))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(
            extract_reported_values(batch_df).select(*_RUN_KEYS, *pivot_exprs)
        )
        existing_df = match_table.read(incoming_df.select(*_RUN_KEYS))
        runs_df = (
            incoming_df.unionByName(existing_df.drop("status"))
            .groupBy(*_RUN_KEYS)
            .agg(*latest_aggs)
        )
        match_table.exchange(existing_df, runs_df.withColumn("status", status))

    return runner.start(responses, process_batch)


def extract_reported_values(responses: DataFrame) -> DataFrame:
    """Return well-formed summary and positions responses with their reported total as ``value``."""

    def get_position_value(position: Column) -> Column:
        return zeroifnull(
            json_number(get_variant_field(position, "walletImpact.currentValue"))
        )

    def sum_position_values(positions: Column) -> Column:
        total = aggregate(
            positions, lit(0.0), lambda acc, p: acc + get_position_value(p)
        )
        return when(forall(positions, lambda p: members(p).isNotNull()), total)

    dataset = col("dataset")
    payload = parse_json_variant("payload")
    value = when(
        dataset == ACCOUNT,
        let(get_variant_field(payload, "investedValue"), json_number),
    ).when(dataset == POSITIONS, let(elements(payload), sum_position_values))
    return (
        responses.filter(dataset.isin(ACCOUNT, POSITIONS))
        .withColumn("value", prevent_inlining(value))
        .filter("value IS NOT NULL")
    )
