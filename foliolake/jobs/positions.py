"""Maintain the current positions, position history and holder sketch tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foliolake.operators.changes import position_versions
from foliolake.operators.current import (
    to_current_positions,
    compute_merge_actions,
    newest_positions,
)
from foliolake.operators.sketches import holder_sketches
from foliolake.sources.lake import Lake
from foliolake.sources.scratch import materialize


def upsert_current_positions(lake: Lake, snapshots: DataFrame) -> DataFrame:
    """Upsert each account's latest snapshot into current positions and delete sold positions.

    Returns every position with its action (see ``compute_merge_actions``). Snapshots that are not
    newer than the stored one are ignored, so merging the same source again is a no-op.
    """
    target = lake.current_positions
    source = materialize(newest_positions(to_current_positions(snapshots)))
    actions = materialize(compute_merge_actions(target.read(), source))
    changes = actions.filter("action != 'kept'")
    target.merge(changes, ["account_id", "ticker"], keep=col("action") != "deleted")
    return actions


def rebuild_position_versions(lake: Lake, snapshots: DataFrame) -> None:
    """Rebuild the position history and its validity intervals from all snapshots."""
    lake.position_versions.overwrite(position_versions(snapshots))


def store_holder_sketches(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the holder sketches for the days in ``snapshots``, preserving other partitions."""
    lake.holder_sketches.overwrite(holder_sketches(snapshots))
