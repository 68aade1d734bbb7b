"""Checking uploads of the asset mapping before one of them replaces the dimension."""

import logging
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from foliolake.jobs.dimensions import refresh_assets
from foliolake.operators.assets import get_mapped_assets
from foliolake.operators.daily import POSITION_KEY, drop_null_tickers
from foliolake.operators.distribution import skew_safe_join
from foliolake.schemas import DIM_ASSET_SCHEMA
from foliolake.sources.lake import Lake
from foliolake.sources.mapping import (
    TICKER_FIELD,
    inspect_documents,
    parse_mapping_entries,
)
from foliolake.sources.scratch import materialize

logger = logging.getLogger(__name__)


def gate_mappings(
    lake: Lake,
    uploads: DataFrame,
    snapshots: DataFrame,
    ticker_field: str = TICKER_FIELD,
) -> DataFrame:
    """Refresh the asset dimension from the highest valid revision and report on every revision.

    A revision is rejected if no entry has the ticker field, since it would turn every asset into
    a placeholder. Each revision is compared with the previous accepted one. The report counts the
    tickers ``added``, ``dropped`` and ``changed``, the held tickers left ``unmapped``, and the
    accounts that ever held a dropped or changed ticker (``accounts_affected``). If no revision is
    accepted, the dimension is left unchanged.
    """
    documents = uploads.select("revision", "document")
    checks = materialize(inspect_documents(documents, ticker_field))
    entries = materialize(parse_mapping_entries(documents, ticker_field, strict=False))
    holdings = materialize(
        drop_null_tickers(snapshots).select(*POSITION_KEY).distinct()
    )

    accepted_by_revision = dict(checks.select("revision", "accepted").collect())
    accepted = sorted(
        revision for revision in accepted_by_revision if accepted_by_revision[revision]
    )
    if rejected := sorted(set(accepted_by_revision) - set(accepted)):
        logger.warning(
            "No entry has the field %s in mapping revisions %s", ticker_field, rejected
        )
    if accepted:
        latest_mapping = entries.filter(col("revision") == accepted[-1]).drop(
            "revision"
        )
        refresh_assets(lake, latest_mapping, holdings)

    revision_pairs = [
        (revision, [None, *accepted][bisect_left(accepted, revision)])
        for revision in accepted_by_revision
    ]
    baselines = lake.spark.createDataFrame(
        revision_pairs, "revision bigint, baseline bigint"
    )
    impact = _compute_revision_impact(
        get_mapped_assets(entries, ["revision"]), baselines, holdings
    )
    held_ticker_count = holdings.agg(count_distinct("ticker")).scalar()
    return checks.join(impact, "revision", "left").select(
        *checks.columns,
        *(
            zeroifnull(name).alias(name)
            for name in ("tickers", "added", "dropped", "changed")
        ),
        (held_ticker_count - zeroifnull("mapped")).alias("unmapped"),
        zeroifnull("accounts_affected").alias("accounts_affected"),
    )


def _compute_revision_impact(
    assets: DataFrame, baselines: DataFrame, holdings: DataFrame
) -> DataFrame:
    assets = assets.select("revision", "ticker", struct(*DIM_ASSET_SCHEMA).alias("new"))
    baseline_assets = baselines.join(
        assets.toDF("baseline", "ticker", "old"), "baseline"
    ).drop("baseline")
    comparison = materialize(
        assets.join(baseline_assets, ["revision", "ticker"], "full")
    )
    held_tickers = holdings.select("ticker").distinct().withColumn("is_held", lit(True))
    ticker_counts = (
        comparison.join(held_tickers, "ticker", "left")
        .groupBy("revision")
        .agg(
            count("new").alias("tickers"),
            count_if(isnull("old")).alias("added"),
            count_if(isnull("new")).alias("dropped"),
            count_if(col("old") != col("new")).alias("changed"),
            count_if(col("is_held") & isnotnull("new")).alias("mapped"),
        )
    )
    affected_tickers = comparison.filter("old IS NOT NULL AND NOT old <=> new").select(
        "revision", "ticker"
    )
    accounts_by_revision = skew_safe_join(
        holdings, affected_tickers, ["ticker"]
    ).groupBy("revision")
    account_counts = accounts_by_revision.agg(
        count_distinct("account_id").alias("accounts_affected")
    )
    return ticker_counts.join(account_counts, "revision", "left")
