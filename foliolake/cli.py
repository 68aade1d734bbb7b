"""Command-line interface with one subcommand per job and one to run predefined queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from foliolake import schemas
from foliolake.days import ONE_DAY, DayRange, utc_today
from foliolake.functions.paths import POSITIONS
from foliolake.jobs import (
    accounts,
    dead_letters,
    gold,
    ingest,
    positions,
    repair,
    silver,
    workflow,
)
from foliolake.jobs.compaction import pack_collected_files, pack_plain_files
from foliolake.jobs.mapping_gate import gate_mappings
from foliolake.operators.account_windows import SILVER, get_backfill_ranges
from foliolake.plans import discover_queries
from foliolake.session import build_session
from foliolake.sources.inputs import read_parquet
from foliolake.sources.lake import Lake
from foliolake.sources.mapping import TICKER_FIELD, read_mapping
from foliolake.streaming import alarms, loads, price_alerts, valuation
from foliolake.streaming.runner import Runner, read_inbox

Arguments = argparse.Namespace

# Maps each streaming job to its start function and input schema.
STREAMING_JOBS = {
    "ingest": (loads.start_ingest, schemas.RESPONSE_SCHEMA),
    "silver": (loads.start_silver, schemas.LANDED_FILE_SCHEMA),
    "refresh": (loads.start_refresh, schemas.LANDED_FILE_SCHEMA),
    "error-alarms": (alarms.start_error_alarms, schemas.INGEST_LOG_SCHEMA),
    "outages": (alarms.start_outages, schemas.INGEST_LOG_SCHEMA),
    "account-values": (valuation.start_account_values, schemas.SNAPSHOT_SCHEMA),
    "summary-matches": (valuation.start_summary_matches, schemas.RESPONSE_SCHEMA),
    "price-alerts": (price_alerts.start_price_alerts, schemas.SNAPSHOT_SCHEMA),
}

# Jobs that incrementally update a derived table from a date range of silver.
DERIVED_TABLES = {
    "current-positions": positions.upsert_current_positions,
    "distinct-snapshots": silver.deduplicate,
    "holder-sketches": positions.store_holder_sketches,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Reports are printed as JSON; DataFrames are shown or written as Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("foliolake").setLevel(logging.INFO)
    result = args.run(args)
    if is_dataclass(result):
        print(json.dumps(asdict(result), indent=2, default=str))
    elif result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def _ingest(args: Arguments) -> ingest.IngestReport:
    """Ingest API responses into bronze."""
    lake = _build_lake(args)
    responses = read_parquet(lake.spark, args.responses, schemas.RESPONSE_SCHEMA)
    return ingest.ingest(lake, responses, _read_registry(lake, args), args.batch)


def _import_files(args: Arguments) -> None:
    """Import a table of collected files into bronze and quarantine data that cannot be loaded."""
    lake = _build_lake(args)
    files = read_parquet(lake.spark, args.files, schemas.LANDED_FILE_SCHEMA)
    ingest.import_files(lake, files)
    ingest.import_dead_letters(lake, files)
    ingest.import_undated_files(lake, files)
    silver.quarantine_files(lake, files)


def _import_history(args: Arguments) -> None:
    """Import a Parquet table of flattened historical snapshots into silver."""
    lake = _build_lake(args)
    silver.import_history(
        lake, read_parquet(lake.spark, args.snapshots, schemas.SNAPSHOT_SCHEMA)
    )


def _silver(args: Arguments) -> silver.SilverReport:
    """Load silver from bronze, incrementally from the watermark or as a backfill."""
    date_args = args.today, args.start, args.end
    return silver.load_silver(
        _build_lake(args), *date_args, find_warnings=args.warnings
    )


def _gold(args: Arguments) -> gold.GoldReport:
    """Load the star schema from silver, incrementally from the watermark or as a backfill."""
    lake = _build_lake(args)
    date_args = (args.today, args.start, args.end)
    return gold.load_gold(
        lake, _read_mapping(lake, args), *date_args, bridge_gaps=not args.consecutive
    )


def _refresh(args: Arguments) -> workflow.WorkflowReport:
    """Load silver and, if that succeeds, gold."""
    lake = _build_lake(args)
    date_args = (args.today, args.start, args.end)
    return workflow.refresh(
        lake, _read_mapping(lake, args), *date_args, bridge_gaps=not args.consecutive
    )


def _replay_dead_letters(args: Arguments) -> DataFrame:
    """Restore dead-lettered positions to bronze and reload the affected silver partitions."""
    lake = _build_lake(args)
    if args.prefix not in (None, lake.positions_prefix):
        return dead_letters.restore_dead_letters(lake.bronze, args.prefix)
    return dead_letters.replay_dead_letters(lake, args.today)


def _backfill_accounts(args: Arguments) -> None:
    """Process a table of per-account backfill requests, first for silver and then for gold."""
    lake = _build_lake(args)
    requests = read_parquet(lake.spark, args.requests, schemas.BACKFILL_REQUEST_SCHEMA)
    silver.reload_ranges(lake, get_backfill_ranges(requests, SILVER), args.today)
    accounts.process_backfill_requests(
        lake, lake.silver.read(), requests, _read_mapping(lake, args), args.today
    )


def _catch_up(args: Arguments) -> DataFrame:
    """Load gold for every account from its own watermark."""
    lake = _build_lake(args)
    return accounts.catch_up(
        lake, lake.silver.read(), _read_mapping(lake, args), args.today
    )


def _update_derived_table(args: Arguments) -> None:
    """Update a table derived from silver."""
    lake = _build_lake(args)
    DERIVED_TABLES[args.table](lake, lake.silver.read(_get_date_range(args)))


def _rebuild_position_versions(args: Arguments) -> None:
    """Rebuild the validity intervals of positions from all of silver."""
    lake = _build_lake(args)
    positions.rebuild_position_versions(lake, lake.silver.read())


def _compact(args: Arguments) -> None:
    """Compact the small files that streaming loads write to silver."""
    _build_lake(args).silver.compact(_get_date_range(args))


def _compact_bronze(args: Arguments) -> DataFrame:
    """Compact small bronze files for completed days and list the fully compacted source files."""
    lake = _build_lake(args)
    if not args.files:
        return pack_plain_files(lake, args.today)
    files = read_parquet(lake.spark, args.files, schemas.LANDED_FILE_SCHEMA)
    return pack_collected_files(lake, files, args.today)


def _audit(args: Arguments) -> DataFrame:
    """List the dates on which gold is inconsistent with silver or its dimensions."""
    daily_audit = repair.audit_gold(
        _build_lake(args), args.since, bridge_gaps=not args.consecutive
    )
    return daily_audit.filter("needs_backfill").orderBy("ingested_date")


def _repair(args: Arguments) -> repair.RepairReport:
    """Repair the fact rows that fail the audit and archive the removed rows."""
    lake = _build_lake(args)
    date_args = (args.today, args.since)
    return repair.repair_gold(
        lake, _read_mapping(lake, args), *date_args, bridge_gaps=not args.consecutive
    )


def _validate_mappings(args: Arguments) -> DataFrame:
    """Write the asset dimension from the latest valid mapping upload and report on each upload."""
    lake = _build_lake(args)
    uploads = read_parquet(lake.spark, args.uploads, schemas.MAPPING_UPLOAD_SCHEMA)
    return gate_mappings(lake, uploads, lake.silver.read(), args.ticker_field)


def _stream(args: Arguments) -> None:
    """Run a streaming job on files arriving in an inbox directory or in bronze."""
    lake = _build_lake(args)
    start_query, schema = STREAMING_JOBS[args.job]
    start_query = partial(start_query, lake)
    if args.job == "ingest":
        start_query = partial(start_query, _read_registry(lake, args))
    elif args.job == "refresh":
        start_query = partial(start_query, _read_mapping(lake, args))

    if args.inbox:
        input_stream = read_inbox(
            lake.spark, args.inbox, schema, args.max_bytes_per_batch
        )
    elif schema == schemas.LANDED_FILE_SCHEMA:
        input_stream = lake.bronze.watch(
            lake.positions_prefix, POSITIONS, args.max_bytes_per_batch
        )
    else:
        raise SystemExit("This job needs --inbox")
    start_query(input_stream, Runner(args.checkpoint, args.interval)).awaitTermination()


def _sql(args: Arguments) -> DataFrame:
    """Run SQL over silver_positions, fact_positions, dim_asset and dim_date."""
    lake = _build_lake(args)
    lake.register_all()
    lake.spark.catalog.setCurrentDatabase(lake.database)
    return lake.spark.sql(args.statement)


def _query(args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return discover_queries()[args.name](build_session(args.master), args.data)


def _list_queries(_: Arguments) -> None:
    """List the predefined queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _build_lake(args: Arguments) -> Lake:
    lake = Lake.at(
        build_session(args.master),
        args.lake,
        database=args.database,
        positions_prefix=args.positions_prefix,
        plain_account_id=args.account_id,
        account_buckets=args.account_buckets,
    )
    layer_roots = {
        "bronze_root": args.bronze,
        "silver_root": args.silver,
        "gold_root": args.gold,
    }
    return replace(lake, **{field: root for field, root in layer_roots.items() if root})


def _get_date_range(args: Arguments) -> DayRange:
    return DayRange(args.since or args.today - ONE_DAY, args.today)


def _read_mapping(lake: Lake, args: Arguments) -> DataFrame:
    if not args.mapping:
        raise SystemExit("This job needs --mapping")
    return read_mapping(lake.spark, args.mapping, args.ticker_field)


def _read_registry(lake: Lake, args: Arguments) -> DataFrame:
    if not args.registry:
        raise SystemExit("This job needs --registry")
    return read_parquet(lake.spark, args.registry, schemas.REGISTRY_SCHEMA)


def _build_parser() -> argparse.ArgumentParser:
    make_parent_parser = partial(argparse.ArgumentParser, add_help=False)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    session_opts = make_parent_parser()
    session_opts.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    lake_opts = make_parent_parser(parents=[session_opts])
    lake_opts.add_argument(
        "--lake", required=True, help="root folder or URI of the lake"
    )
    for layer in ("bronze", "silver", "gold"):
        lake_opts.add_argument(
            f"--{layer}", help=f"root of {layer}, if not LAKE/{layer}"
        )
    lake_opts.add_argument(
        "--database", default=Lake.database, help="catalog database of the tables"
    )
    lake_opts.add_argument(
        "--positions-prefix", default=Lake.positions_prefix, help="folder in bronze"
    )
    lake_opts.add_argument(
        "--account-buckets",
        type=int,
        default=Lake.account_buckets,
        help="partitions of the tables kept by account; must stay the same for a lake",
    )
    lake_opts.add_argument(
        "--account-id", type=int, default=0, help="account of plain bronze files"
    )
    lake_opts.add_argument(
        "--today",
        default=utc_today(),
        help="default: the current UTC day",
        **date_kwargs,
    )
    backfill_opts = make_parent_parser()
    backfill_opts.add_argument(
        "--start", help="backfill from this day; the watermark stays", **date_kwargs
    )
    backfill_opts.add_argument(
        "--end", help="last day of the backfill; default: today", **date_kwargs
    )
    recent_opts = make_parent_parser()
    recent_opts.add_argument(
        "--since", help="first day to read; default: yesterday", **date_kwargs
    )
    history_opts = make_parent_parser()
    history_opts.add_argument(
        "--since",
        default=date.min,
        help="first day to read; default: all",
        **date_kwargs,
    )
    mapping_opts = make_parent_parser()
    mapping_opts.add_argument("--mapping", help="the asset mapping's JSON file")
    mapping_opts.add_argument(
        "--ticker-field", default=TICKER_FIELD, help="an entry's ticker field"
    )
    gap_opts = make_parent_parser()
    gap_opts.add_argument(
        "--consecutive", action="store_true", help="returns never bridge a gap"
    )
    registry_opts = make_parent_parser()
    registry_opts.add_argument(
        "--registry", help="Parquet table of datasets, shapes and prefixes"
    )
    batch_opts = make_parent_parser()
    batch_opts.add_argument(
        "--batch", help="name under which a retry replaces its earlier attempt"
    )
    output_opts = make_parent_parser()
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="foliolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest, lake_opts, registry_opts, batch_opts).add_argument(
        "--responses", required=True
    )
    add_command("import-files", _import_files, lake_opts).add_argument(
        "--files", required=True
    )
    add_command("import-history", _import_history, lake_opts).add_argument(
        "--snapshots", required=True
    )
    add_command("silver", _silver, lake_opts, backfill_opts).add_argument(
        "--warnings",
        action="store_true",
        help="list what was passed over in silver/warnings",
    )
    add_command("gold", _gold, lake_opts, backfill_opts, mapping_opts, gap_opts)
    add_command("refresh", _refresh, lake_opts, backfill_opts, mapping_opts, gap_opts)
    replay_parser = add_command(
        "replay-dead-letters", _replay_dead_letters, lake_opts, output_opts
    )
    replay_parser.add_argument(
        "--prefix", help="restore the dataset in this bronze folder instead"
    )
    backfill_parser = add_command(
        "backfill-accounts", _backfill_accounts, lake_opts, mapping_opts
    )
    backfill_parser.add_argument("--requests", required=True)
    add_command("catch-up", _catch_up, lake_opts, mapping_opts, output_opts)
    add_command("derive", _update_derived_table, lake_opts, recent_opts).add_argument(
        "table", choices=DERIVED_TABLES
    )
    add_command("position-versions", _rebuild_position_versions, lake_opts)
    add_command("compact", _compact, lake_opts, recent_opts)
    compaction_parser = add_command(
        "pack-bronze", _compact_bronze, lake_opts, output_opts
    )
    compaction_parser.add_argument(
        "--files", help="table of collected files; default: plain bronze files"
    )
    add_command("audit", _audit, lake_opts, history_opts, gap_opts, output_opts)
    add_command("repair", _repair, lake_opts, history_opts, mapping_opts, gap_opts)
    validation_parser = add_command(
        "gate-mappings", _validate_mappings, lake_opts, output_opts
    )
    validation_parser.add_argument(
        "--uploads", required=True, help="Parquet table of the mapping's revisions"
    )
    validation_parser.add_argument(
        "--ticker-field", default=TICKER_FIELD, help="an entry's ticker field"
    )
    stream_parser = add_command(
        "stream", _stream, lake_opts, mapping_opts, registry_opts
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", help="folder of Parquet files; default: plain bronze files"
    )
    stream_parser.add_argument("--checkpoint", required=True)
    stream_parser.add_argument(
        "--interval", help='such as "1 minute"; default: drain the inbox and stop'
    )
    stream_parser.add_argument("--max-bytes-per-batch", type=int)
    add_command("sql", _sql, lake_opts, output_opts).add_argument("statement")
    query_parser = add_command("query", _query, session_opts, output_opts)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    add_command("list", _list_queries)
    return parser
