"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, percentile, percentile_approx, when

from foliolake.operators.distribution import broadcast_if_small, skew_safe_join


def exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute each group's ``observations`` count and one exact quantile per named probability.

    Quantiles are interpolated linearly at position ``p * (n - 1)`` of the sorted non-null values.

    Spark's exact ``percentile`` holds all distinct values of a group in one task. To limit memory,
    a first pass uses a mergeable sketch, with rank error at most ``n / accuracy``, to find a narrow
    bracket around each target rank. The second pass clamps values outside the brackets to the
    nearest bound below them, or to the lowest bound. This preserves ordering and the quantiles, but
    leaves only about ``10 / accuracy`` of the values distinct per bracket. ``df`` is scanned twice.
    """
    df = df.select(*group_keys, value_col).filter(col(value_col).isNotNull())
    margin = 4 / accuracy
    bound_probabilities = [
        min(max(p + sign * margin, 0.0), 1.0)
        for p in sorted(probabilities.values())
        for sign in (-1, 1)
    ]
    # Skip groups with fewer than ``accuracy`` rows: the margin would not cover the sketch error
    # plus the two interpolated ranks, and their cardinality does not need reducing.
    brackets = (
        df.groupBy(*group_keys)
        .agg(
            count("*").alias("size"),
            percentile_approx(value_col, bound_probabilities, accuracy).alias("edges"),
        )
        .filter(col("size") >= accuracy)
        .drop("size")
    )

    value, bounds = col(value_col), col("edges")
    clamped = when(bounds.isNull(), value)
    for lower_index in reversed(range(0, len(bound_probabilities), 2)):
        clamped = clamped.when(
            value >= bounds[lower_index], least(value, bounds[lower_index + 1])
        )
    quantiles = percentile(clamped.otherwise(bounds[0]), list(probabilities.values()))
    return (
        skew_safe_join(df, broadcast_if_small(brackets), group_keys, "left")
        .groupBy(*group_keys)
        .agg(count("*").alias("observations"), quantiles.alias("quantiles"))
        .select(
            *group_keys,
            "observations",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
    )
