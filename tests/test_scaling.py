"""Tests for query plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from foliolake.days import DayRange
from foliolake.jobs import repair
from foliolake.jobs.gold import import_facts
from foliolake.jobs.silver import import_history
from foliolake.operators.dedup import distinct_snapshots
from foliolake.operators.distribution import (
    broadcast_if_small,
    skew_safe_join,
    repartition_if_small,
)
from foliolake.operators.facts import build_facts_for_days, build_position_facts
from foliolake.operators.flatten import flatten, silver_rows
from foliolake.operators.lines import extract_dataset_lines
from foliolake.plans import gold, market, monitoring, portfolio
from foliolake.sources.bronze import Bronze
from foliolake.sources.inputs import Inputs
from foliolake.sources.tables import PartitionedTable
from tests.builders import list_data_files, day, mapping, snapshot, snapshots, values

UNSCALABLE_OPERATORS = (
    "BatchEvalPython",
    "BroadcastExchange",
    "CartesianProduct",
    "Exchange SinglePartition",
    "NestedLoopJoin",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        gold.star_join,
        market.ticker_daily_prices,
        market.implied_fx_rates,
        monitoring.schedule_gaps,
        monitoring.staleness_at_failure,
        portfolio.allocation_rollup,
        portfolio.inferred_trades,
        portfolio.money_weighted_return,
    ],
)
def test_query_plan_has_no_unscalable_operators(
    foreign_spark, small_dir, plan_of, query
):
    plan = plan_of(query(foreign_spark, small_dir))
    assert [node for node in UNSCALABLE_OPERATORS if node in plan] == []


def test_gold_load_prunes_scan_and_aggregates_before_window(spark, lake, plan_of):
    import_history(lake, snapshots(spark, *(snapshot("A", n) for n in (1, 2, 3))))
    facts_df = build_facts_for_days(lake.silver.read(), DayRange(day(3), day(3)))

    formatted_plan = plan_of(facts_df, "formatted")
    assert re.search(
        r"PartitionFilters: .*>= 2024-03-02.*<= 2024-03-03", formatted_plan
    )
    assert "IsNotNull(ticker)" in formatted_plan
    assert "isin" not in re.search(r"ReadSchema: .*", formatted_plan).group()
    nodes = re.findall(r"Window \[|Exchange|Aggregate|FileScan", plan_of(facts_df))
    assert nodes == [
        "Window [",
        "Exchange",
        "Aggregate",
        "Exchange",
        "Aggregate",
        "FileScan",
    ]


@pytest.mark.parametrize(
    ("count", "shuffles", "files"), [(120_000, False, 8), (120, True, 4)]
)
def test_import_history_shuffles_only_to_avoid_small_files(
    spark, lake, plan_of, monkeypatch, count, shuffles, files
):
    original_overwrite = PartitionedTable.overwrite
    shuffle_flags = []

    def spy_overwrite(table, df, *, rebalance=True):
        shuffle_flags.append(rebalance or "Exchange" in plan_of(df))
        original_overwrite(table, df, rebalance=rebalance)

    monkeypatch.setattr(PartitionedTable, "overwrite", spy_overwrite)
    date_col = date_add(lit(day(1)), (col("id") % 4).cast("int")).alias("ingested_date")
    df = spark.range(count, numPartitions=2).select(
        col("id").alias("account_id"), date_col
    )
    import_history(lake, df)
    assert shuffle_flags == [shuffles]
    assert len(list_data_files(lake.silver.path)) == files
    assert values(lake.silver.read(), *df.columns) == values(df, *df.columns)


def test_repair_gold_shuffles_each_table_once(spark, lake, plan_of, monkeypatch):
    import_history(lake, snapshots(spark, snapshot("A", 1, 5), snapshot("A", 2, 6)))
    stale_df, conflicting_df = (
        build_position_facts(snapshots(spark, snapshot("A", 1, price)))
        for price in (3, 4)
    )
    import_facts(lake, stale_df.union(stale_df).union(conflicting_df))
    original_materialize = repair.materialize
    plans = []

    def spy_materialize(df):
        plans.append(plan_of(df))
        return original_materialize(df)

    monkeypatch.setattr(repair, "materialize", spy_materialize)
    repair.repair_gold(lake, mapping(spark), today=day(2))
    assert [plan.count("Exchange") for plan in plans] == [2]
    assert values(lake.facts.read(), "close_price") == [5, 6]
    assert values(lake.removed_facts.read(), "close_price") == [3, 3, 4]
    repair_log = values(lake.fact_repairs.read(), "action", "rows_before")
    assert repair_log == [("inserted", 0), ("replaced", 3)]


def test_deduplication_shuffles_once(foreign_spark, plan_of):
    rows = [
        snapshot(ticker, 1, price)
        for ticker in ("A", None)
        for price in (2, None, 3, 2)
    ]
    deduped_df = distinct_snapshots(snapshots(foreign_spark, *rows))
    assert re.findall(r"Exchange|Sort \[|Join", plan_of(deduped_df)) == [
        "Sort [",
        "Exchange",
    ]
    assert values(deduped_df, "ticker", "current_price", "copies", "variants") == [
        (None, None, 1, 1),
        (None, 2, 2, 1),
        (None, 3, 1, 1),
        ("A", 3, 4, 3),
    ]


def test_small_packed_files_do_not_skew_scan_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    bronze = Bronze(session, str(tmp_path))
    for batch_id, num_rows, num_files in (("large", 32_000, 4), ("late", 12, 12)):
        lines_df = session.range(num_rows, numPartitions=num_files).selectExpr(
            "id AS file_id",
            "1 AS line_no",
            "1L AS account_id",
            "'positions' AS dataset",
            "'a.json' AS file_path",
            "timestamp_seconds(0) AS landed_at",
            "sha2(string(id), 256) AS line",
            "DATE '2024-03-01' AS ingested_date",
        )
        bronze.append(lines_df, "positions/", batch_id)
    row_counts = values(
        bronze.read("positions/").groupBy(spark_partition_id()).count(), "count"
    )
    assert (sum(row_counts), max(row_counts)) == (32_012, 8_000)


def test_flatten_avoids_shuffle_and_per_column_json_parsing(spark, small_dir, plan_of):
    flattened_df = flatten(
        extract_dataset_lines(Inputs(spark, small_dir).files, "positions")
    )
    assert "Exchange" not in plan_of(silver_rows(flattened_df))
    assert plan_of(flattened_df.drop("reason")).count("from_json") == 2


def test_skew_safe_join_splits_skewed_partition_between_aggregations(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(90_000, numPartitions=8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).try_cast("int").alias("key"),
        xxhash64("id").alias("value"),
    )
    min_df = df.groupBy("key").agg(F.min("value").alias("least"))
    counts_df = (
        skew_safe_join(df, min_df, ["key"])
        .filter("value > least")
        .groupBy("key")
        .count()
    )
    assert counts_df.collect() == [(0, 29_999)]
    assert "skew=true" in plan_of(counts_df)


def test_skew_safe_join_never_broadcasts_left_side(spark, plan_of):
    df = spark.range(6).select(nullif(col("id") % 3, lit(0)).alias("key"))
    lookup_df = df.filter("key = 1").distinct().withColumn("wide", lit("text"))
    joined_df = skew_safe_join(df, lookup_df, ["key"])
    assert "BuildLeft" not in plan_of(joined_df)
    assert joined_df.collect() == [(1, "text")] * 2


@pytest.mark.parametrize(
    ("keys", "width", "join"),
    [
        (10, 1, "BroadcastHashJoin"),
        (1000, 1, "SortMergeJoin"),
        (10, 5000, "SortMergeJoin"),
    ],
)
def test_broadcast_if_small_uses_measured_size_instead_of_estimate(
    spark, plan_of, keys, width, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16KB")
    df = session.range(100_000).select((col("id") % keys).alias("key"))
    lookup_df = df.distinct().withColumn("text", repeat(lit("x"), width))
    assert join in plan_of(skew_safe_join(df, broadcast_if_small(lookup_df), ["key"]))


def test_repartition_if_small_is_noop_with_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_if_small(df) is df
