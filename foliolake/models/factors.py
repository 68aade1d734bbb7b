"""Common return factors from principal component analysis (PCA) with tickers as the variables.

The covariance matrix is quadratic in the number of tickers, so the components are derived from the
day-by-day Gram matrix, whose size depends only on the number of days. Spark aggregates that matrix
over all tickers, the driver computes its eigenvectors, and Spark projects each ticker onto them.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, signum, struct

from foliolake.functions.columns import clip
from foliolake.operators import kernels
from foliolake.operators.distribution import skew_safe_join
from foliolake.operators.prices import build_return_series, compute_ticker_returns
from foliolake.sources.inputs import create_empty_df
from foliolake.sources.scratch import materialize

_LOADING_SCHEMA = {
    "ticker": "string",
    "factor": "int",
    "loading": "double",
    "explained_share": "double",
}

# Components that explain a smaller share of the variance are dropped as numerical noise.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-12


def factor_loadings(
    snapshots: DataFrame,
    num_factors: int = 3,
    min_days: int = 20,
    max_abs_return: float = 0.1,
) -> DataFrame:
    """Compute ticker loadings on the top factors, and each factor's explained variance ratio.

    Returns are clipped and centred per ticker, and missing days count as 0. Each factor has unit
    norm, with its sign chosen so that its largest-magnitude loading is positive.
    """
    clipped_return = clip("daily_return", -max_abs_return, max_abs_return)
    returns = compute_ticker_returns(snapshots).withColumn(
        "daily_return", clipped_return
    )
    series = materialize(build_return_series(returns, min_days))
    days = np.sort(
        [day for (day,) in series.select(explode("days")).distinct().collect()]
    )

    eigenvalues, eigenvectors = np.linalg.eigh(_gram_matrix(series, days))
    top_indices = np.argsort(-eigenvalues)[:num_factors]
    top_indices = top_indices[
        eigenvalues[top_indices] > _MIN_EXPLAINED_VARIANCE_RATIO * eigenvalues.sum()
    ]
    if not top_indices.size:
        return create_empty_df(snapshots.sparkSession, _LOADING_SCHEMA)

    weights = eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    projected = series.mapInPandas(
        lambda batches: kernels.project_returns(batches, days, weights),
        "ticker string, loadings array<double>",
    )
    loadings = projected.select(
        "ticker", posexplode("loadings").alias("index", "loading")
    )
    dominant_loading = F.max(struct(F.abs("loading"), "loading"))["loading"]
    signs = loadings.groupBy("index").agg(signum(dominant_loading).alias("sign"))
    variance_ratios = lit((eigenvalues[top_indices] / eigenvalues.sum()).tolist())
    return skew_safe_join(loadings, signs, ["index"]).select(
        "ticker",
        (col("index") + 1).alias("factor"),
        (col("loading") * col("sign")).alias("loading"),
        variance_ratios[col("index")].alias("explained_share"),
    )


def _gram_matrix(series: DataFrame, days: np.ndarray) -> np.ndarray:
    """Compute the day-by-day Gram matrix of centred returns, summed over all tickers."""
    entries = (
        series.mapInPandas(
            lambda batches: kernels.compute_partial_gram_matrix(batches, days),
            "i int, j int, product double",
        )
        .groupBy("i", "j")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    gram = np.zeros((len(days), len(days)))
    i = entries["i"].to_numpy()
    j = entries["j"].to_numpy()
    gram[i, j] = gram[j, i] = entries["product"].to_numpy()
    return gram
