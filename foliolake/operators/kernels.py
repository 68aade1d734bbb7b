"""NumPy matrix kernels that run within a single task, on one tile or on batches of series."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialize these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A variance below this fraction of its sum of squares has lost too much precision to cancellation.
_CONDITIONING_THRESHOLD = 1e-4


def correlations(tile: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """Compute the Pearson correlation of each pair of series in a tile over their shared days."""
    returns = _build_return_matrix(
        tile, np.unique(np.concatenate(tile["days"].to_list()))
    )
    left, right = _block_row_indices(tile)
    valid_mask = (~np.isnan(returns)).astype(float)
    centred = np.where(
        valid_mask > 0, returns - np.nanmedian(returns, axis=1, keepdims=True), 0.0
    )

    overlap_counts = valid_mask[left] @ valid_mask[right].T
    i, j = _select_pairs(tile, overlap_counts >= min_days)
    n = overlap_counts[i, j]

    def pairwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a[left] @ b[right].T)[i, j]

    sum_x = pairwise_dot(centred, valid_mask)
    sum_y = pairwise_dot(valid_mask, centred)
    sum_sq_x = pairwise_dot(centred**2, valid_mask)
    sum_sq_y = pairwise_dot(valid_mask, centred**2)
    sq_dev_x = sum_sq_x - sum_x**2 / n
    sq_dev_y = sum_sq_y - sum_y**2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = (pairwise_dot(centred, centred) - sum_x * sum_y / n) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    ill_conditioned = sq_dev_x < _CONDITIONING_THRESHOLD * sum_sq_x
    ill_conditioned |= sq_dev_y < _CONDITIONING_THRESHOLD * sum_sq_y
    for pair in np.flatnonzero(ill_conditioned):
        corr[pair] = _two_pass_correlation(
            returns[left[i[pair]]], returns[right[j[pair]]]
        )

    tickers = tile["ticker"].to_numpy()
    return pd.DataFrame(
        {
            "one": tickers[left[i]],
            "other": tickers[right[j]],
            "shared_days": n.astype(np.int64),
            "correlation": np.clip(corr, -1.0, 1.0),
        }
    )


def find_correlation_edges(
    tile: pd.DataFrame, min_days: int, threshold: float
) -> pd.DataFrame:
    """Return the degree and ``peer`` of each ticker with a correlation of at least ``threshold``.

    The peer is the root of the ticker's connected component within the tile, so a dense cluster
    emits one row per ticker instead of one per pair.
    """
    pairs = correlations(tile, min_days)
    pairs = pairs[pairs["correlation"] >= threshold]
    src, tickers = pd.factorize(np.concatenate([pairs["one"], pairs["other"]]))
    dst = np.roll(src, len(pairs))
    parent = np.arange(len(tickers))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(parent, parent[src], parent[dst])
        parent = parent[parent]
    degrees = np.bincount(src, minlength=len(tickers))
    return pd.DataFrame({"ticker": tickers, "peer": tickers[parent], "links": degrees})


def count_co_holders(tile: pd.DataFrame, min_holders: int) -> pd.DataFrame:
    """Count the accounts holding both tickers of each pair in a tile or one of its ``shards``.

    Counts for an unsharded tile are final, so those below ``min_holders`` are dropped in the task.
    """
    holdings = tile.explode("tickers", ignore_index=True)
    account_codes, account_ids = pd.factorize(holdings["account_id"])
    ticker_codes, tickers = pd.factorize(holdings["tickers"])
    incidence_matrix = np.zeros((len(tickers), len(account_ids)), dtype=np.float32)
    incidence_matrix[ticker_codes, account_codes] = 1

    left, right = _block_row_indices(holdings.drop_duplicates("tickers"))
    pair_counts = incidence_matrix[left] @ incidence_matrix[right].T
    i, j = _select_pairs(
        tile, pair_counts >= (min_holders if tile["shards"].iat[0] == 1 else 1)
    )
    return pd.DataFrame(
        {
            "one": tickers[left[i]],
            "other": tickers[right[j]],
            "both": pair_counts[i, j].astype(np.int64),
        }
    )


def compute_partial_gram_matrix(
    batches: Iterator[pd.DataFrame], days: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield the lower triangle of a task's partial day-by-day Gram matrix of centred returns."""
    gram = np.zeros((len(days), len(days)))
    for batch in batches:
        centred = _build_centred_matrix(batch, days)
        gram += centred.T @ centred
    i, j = np.nonzero(np.tril(gram))
    yield pd.DataFrame({"i": i, "j": j, "product": gram[i, j]})


def project_returns(
    batches: Iterator[pd.DataFrame], days: np.ndarray, weights: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Multiply each ticker's centred returns by a ``weights`` matrix with one row per day."""
    for batch in batches:
        loadings = _build_centred_matrix(batch, days) @ weights
        yield pd.DataFrame({"ticker": batch["ticker"], "loadings": list(loadings)})


def _block_row_indices(tile: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two blocks, which are identical for a diagonal tile."""
    block = tile["block"]
    return np.flatnonzero(block == tile["low_block"]), np.flatnonzero(
        block == tile["high_block"]
    )


def _select_pairs(tile: pd.DataFrame, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return indices set in ``mask``. Diagonal tiles use the upper triangle to avoid duplicates."""
    on_diagonal = tile["low_block"].iat[0] == tile["high_block"].iat[0]
    return np.nonzero(np.triu(mask, 1) if on_diagonal else mask)


def _build_return_matrix(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Build a series-by-day matrix with NaN for missing returns. ``days`` must be sorted."""
    row_indices = np.repeat(np.arange(len(series)), series["days"].map(len))
    col_indices = np.searchsorted(days, np.concatenate(series["days"].to_list()))
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[row_indices, col_indices] = np.concatenate(series["returns"].to_list())
    return matrix


def _build_centred_matrix(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Build the return matrix with each series mean-centred and missing returns filled with 0."""
    matrix = _build_return_matrix(series, days)
    # Subtract the minimum first so a constant series becomes exactly 0.
    matrix -= np.nanmin(matrix, axis=1, keepdims=True)
    return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))


def _two_pass_correlation(x: np.ndarray, y: np.ndarray) -> float:
    overlap_mask = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[overlap_mask], y[overlap_mask]
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    return np.corrcoef(x - x[0], y - y[0])[0, 1]
