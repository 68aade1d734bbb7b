"""Classify captured URLs against the blocklists and allowlists in effect at fetch time.

Domain ownership changes and lists get corrected, so the current list can misclassify old captures.
Lists are therefore given as timestamped entries and converted to validity intervals. Each capture
is exploded into its few candidate patterns, making the as-of join an equi-join with a time filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from foliolake.functions.columns import prevent_inlining
from foliolake.llm.selection import unique_column_name
from foliolake.operators.distribution import broadcast_if_small
from foliolake.operators.timeline import with_neighbours

# Actions in ascending precedence, which breaks ties between a list's entries at the same time.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path before any query.
_URL = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#\\]*@)?"
    r"(\[[0-9a-f:.]++\]|[^/?#\\:@\s]++)(?::\d*+)?(?=[/?#\\]|\s*+$)([^?#]*+)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to ``[valid_from, valid_to)`` intervals, where null means unbounded.

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``effective_at`` and ``expires_at``. A
    pattern is a domain, which also matches subdomains, with an optional path prefix. An entry is
    valid until it expires or is superseded by a later one for the same list and pattern.

    A null ``effective_at`` means no lower bound. Duplicate entries are collapsed, keeping the
    latest expiry. Entries with an unknown action or a pattern without a host are ignored.
    """
    action_rank = array_position(lit(list(ACTIONS)), col("action"))
    precedence = struct(
        action_rank.alias("rank"), isnull("expires_at"), "expires_at", "action"
    )
    events = (
        _with_url_parts(
            entries, "pattern", "list_name", "effective_at", precedence.alias("choice")
        )
        .filter((col("choice.rank") > 0) & (size("labels") > 0))
        .groupBy(
            "list_name",
            _build_url_pattern(col("labels"), col("segments")).alias("pattern"),
            col("effective_at").alias("valid_from"),
        )
        .agg(F.max("choice").alias("choice"))
        .withColumn(
            "_time", coalesce("valid_from", expr("TIMESTAMP '0001-01-02 00:00:00Z'"))
        )
    )
    return (
        with_neighbours(events, ["list_name", "pattern"], "_time", "_time")
        .withColumn("valid_to", least("following", "choice.expires_at"))
        .filter("choice.action != 'remove' AND (valid_to IS NULL OR _time < valid_to)")
        .select("list_name", "pattern", "choice.action", "valid_from", "valid_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the matched ``rule`` based on each row's ``url`` and ``fetched_at``.

    Active entries are ranked by longest domain, then longest path, then block over allow, then
    list name descending. Scheme, user, port, query, fragment and case are ignored. The verdict is
    ``block``, ``allow``, ``unlisted``, or ``invalid`` if the URL is null or has no host. Captures
    with a null timestamp match only entries with no end time. Duplicate rows are preserved, and
    existing ``verdict`` and ``rule`` columns are replaced.
    """
    rules = broadcast_if_small(validity_intervals(entries))
    domain = substring_index("pattern", "/", 1)
    depths = size(split(domain, r"\.")), size(split("pattern", "/")) - 1
    max_depths = rules.agg(
        *(coalesce(F.max(depth), lit(1)) for depth in depths)
    ).first()

    parsed_captures = _with_url_parts(
        captures.select("url", "fetched_at"), "url", "url", "fetched_at"
    )
    candidate_pattern = explode(_covering_patterns(*max_depths)).alias("pattern")
    candidates = parsed_captures.filter(size("labels") > 0).select(
        "url", "fetched_at", candidate_pattern
    )
    is_active = expr(
        "coalesce(valid_from <= fetched_at, true) AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    precedence = struct(*depths, col("action") == "block", "list_name")
    matched_rules = (
        candidates.join(rules, "pattern")
        .filter(is_active)
        .groupBy("url", "fetched_at")
        .agg(max_by(struct(*rules.columns), precedence).alias("rule"))
    )

    captures = captures.drop("verdict", "rule")
    url_col = unique_column_name(captures, "url")
    time_col = unique_column_name(captures, "fetched_at")
    join_condition = col("url").eqNullSafe(col(url_col)) & col("fetched_at").eqNullSafe(
        col(time_col)
    )
    has_host = size(_extract_host_labels(col("url"))) > 0
    verdict = coalesce("rule.action", when(has_host, "unlisted").otherwise("invalid"))
    return (
        captures.join(
            matched_rules.toDF(url_col, time_col, "rule").hint("rebalance"),
            join_condition,
            "left",
        )
        .drop(url_col, time_col)
        .withColumn("verdict", verdict)
    )


def _with_url_parts(df: DataFrame, url_col: str, *cols: Column | str) -> DataFrame:
    """Select ``cols`` plus the host ``labels`` and path ``segments`` parsed from ``url_col``."""
    path = rtrim(regexp_extract(lower(url_col), _URL, 2))
    segments = array_remove(split(path, r"[/\\]"), "")
    url_parts = struct(
        _extract_host_labels(col(url_col)).alias("labels"), segments.alias("segments")
    )
    df = df.select(*cols, prevent_inlining(url_parts).alias("_address"))
    return df.select("*", "_address.*").drop("_address")


def _extract_host_labels(url: Column) -> Column:
    return array_remove(split(regexp_extract(lower(url), _URL, 1), r"\."), "")


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Build every combination of domain suffix and path prefix, up to the maximum rule depth."""
    labels = col("labels")
    segments = col("segments")
    # IP addresses have no parent domains, so they must match in full.
    min_labels = when(element_at(labels, -1).rlike(r"^\d+$"), size(labels)).otherwise(1)
    domain_depths = sequence(
        min_labels, greatest(min_labels, least(size(labels), lit(max_labels)))
    )
    path_depths = sequence(lit(0), least(size(segments), lit(max_segments)))

    def build_domain_patterns(n: Column) -> Column:
        domain = F.slice(labels, -n, n)
        return transform(
            path_depths, lambda m: _build_url_pattern(domain, F.slice(segments, 1, m))
        )

    return flatten(transform(domain_depths, build_domain_patterns))
