"""Test that batches of landed files load in parallel and without redundant work."""

import gzip

from pyspark.sql.functions import (
    col,
    lit,
    repeat,
    spark_partition_id,
    timestamp_seconds,
)

from foliolake import schemas
from foliolake.jobs.gold import restate_accounts
from foliolake.jobs.ingest import import_files
from foliolake.jobs.silver import add_files
from foliolake.sources.bronze import Bronze
from foliolake.sources.lake import Lake
from foliolake.streaming.replay import replay
from tests.builders import (
    list_data_files,
    day,
    make_df,
    make_landed_file,
    mapping,
    make_position_line,
    values,
)

PATH = "positions/2024/03/01/a.json"


def test_single_partition_input_is_read_by_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    input_df = session.range(320_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS body"
    )
    rows_per_task = []

    def record_partition_sizes(batch_df, _):
        rows_per_task.extend(
            values(batch_df.groupBy(spark_partition_id()).count(), "count")
        )

    replay(
        [input_df], lambda stream, runner: runner.start(stream, record_partition_sizes)
    )
    assert sum(rows_per_task) == 320_000
    assert max(rows_per_task) < 160_000


def test_batch_is_scanned_once_each_for_listing_silver_and_bronze(spark, lake):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(file):
        read_count.add(1)
        return file

    # As with a streaming micro-batch, Spark cannot apply column pruning to this RDD.
    rdd = spark.sparkContext.parallelize(
        [make_landed_file(1, PATH, make_position_line("A", 5))]
    )
    files_df = spark.createDataFrame(
        rdd.map(count_read), schemas.to_ddl(schemas.LANDED_FILE_SCHEMA)
    )
    restate_accounts(lake, mapping(spark), add_files(lake, files_df, day(1)), day(1))
    assert values(lake.facts.read(), "close_price") == [5]
    assert read_count.value == 3


def test_large_batch_is_written_idempotently_without_repartitioning(spark, lake):
    num_tasks = max(2, spark.sparkContext.defaultParallelism)

    def make_files(first_id):
        return spark.range(
            first_id, first_id + num_tasks, numPartitions=num_tasks
        ).select(
            col("id").alias("file_id"),
            col("id").alias("account_id"),
            lit(PATH).alias("file_path"),
            timestamp_seconds("id").alias("landed_at"),
            repeat(lit("{}\n"), 10_000).alias("body"),
        )

    for _ in range(2):
        add_files(lake, make_files(0), day(1))
        assert len(list_data_files(lake.silver.path)) == num_tasks
    add_files(lake, make_files(1), day(1))
    assert values(lake.silver.read().groupBy("file_id").count(), "count") == [
        10_000
    ] * (num_tasks + 1)


def test_bronze_append_skips_join_for_new_files_within_existing_id_range(
    foreign_spark, tmp_path, monkeypatch
):
    lake = Lake.at(foreign_spark, str(tmp_path))
    original_append = Bronze.append
    join_flags = []

    def spy_append(bronze, lines_df, *args):
        join_flags.append(
            "Join" in lines_df._jdf.queryExecution().optimizedPlan().toString()
        )
        original_append(bronze, lines_df, *args)

    monkeypatch.setattr(Bronze, "append", spy_append)
    for file_ids in ((1, 3), (2,), (2, 4)):
        files = [make_landed_file(file_id, PATH, *["{}"] * 12) for file_id in file_ids]
        import_files(lake, make_df(foreign_spark, schemas.LANDED_FILE_SCHEMA, files))
    assert join_flags == [False, False, True]
    assert (
        values(lake.bronze.read("positions/").groupBy("file_id").count(), "count")
        == [12] * 4
    )


def test_add_files_and_import_files_write_same_bronze_lines(spark, lake, tmp_path):
    # Synthetic data: records with unusual formatting or values, and lines that are not valid records.
    valid_lines = [
        make_position_line("A"),
        "",
        " \t\r",
        " { } \r",
        '{"quantity": "2", "instrument": 1}',
    ]
    corrupt_lines = ['{"cut": ', "[{}]", "null", "{}{}", "\f"]
    bodies = [valid_lines, [""], *([*valid_lines, line] for line in corrupt_lines)]
    rows = [
        make_landed_file(file_id, PATH, *lines) for file_id, lines in enumerate(bodies)
    ]
    files_df = make_df(spark, schemas.LANDED_FILE_SCHEMA, rows)
    import_lake = Lake.at(spark, str(tmp_path / "other"))

    def read_bronze_lines(target_lake):
        gzip_files = list_data_files(target_lake.bronze.folder("positions/"))
        return sorted(
            b"".join(gzip.decompress(file.read_bytes()) for file in gzip_files).split(
                b"\n"
            )
        )

    add_files(lake, files_df, day(1))
    import_files(import_lake, files_df)
    assert read_bronze_lines(lake) == read_bronze_lines(import_lake)
    assert values(lake.quarantine.read(), "line") == sorted(corrupt_lines)
