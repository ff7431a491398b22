"""Per-task correlation kernels that multiply two tiles of return series and reduce the result locally.

The pairwise kernels take an Arrow table of the funds in one or two tiles, with their ``ticker``, their
mean-centered, L2-normalized ``series``, their ``tile`` and the ``partner`` tile it is paired with.
Tiles are multiplied ``block_size`` funds at a time to bound task memory. Correlations are represented
as fixed-point integers in units of 1e-8, so tie and threshold comparisons are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORE_SCALE = 10**8
_NO_SCORE = -2 * _SCORE_SCALE
# Small angles are numerically imprecise, so prune only when a bound exceeds the limit by more than this.
_ANGLE_TOLERANCE = 1e-6


def find_top_peers(funds: pa.Table, count: int, block_size: int) -> pa.Table:
    """Return each fund's ``count`` most correlated peers per block, breaking ties by ascending ticker."""
    results = []
    for left, right, scores in _iter_block_correlations(funds, block_size):
        results.append(_top_k_per_row(left, right, scores, count))
        if right is not left:
            results.append(_top_k_per_row(right, left, scores.T, count))
    return pa.concat_tables(results)


def find_local_components(
    funds: pa.Table, threshold: float, block_size: int
) -> pa.Table:
    """Return each connected fund's degree (``links``) and component representative (``anchor``) per block pair.

    Emits one row per fund and block, regardless of the number of edges.
    """
    results = []
    for left, right, scores in _iter_block_correlations(funds, block_size):
        src, dst = np.nonzero(scores >= round(threshold * _SCORE_SCALE))
        tickers = left["ticker"]
        if right is not left:
            src, dst = np.append(src, dst + len(left)), np.append(dst + len(left), src)
            tickers = pa.concat_tables([left, right])["ticker"]
        degrees = np.bincount(src, minlength=len(tickers))
        representatives = tickers.take(_label_components(len(tickers), src, dst))
        results.append(
            pa.table(
                {"ticker": tickers, "anchor": representatives, "links": degrees}
            ).filter(degrees > 0)
        )
    return pa.concat_tables(results)


def find_new_correlated_pairs(
    funds: pa.Table, threshold: float, block_size: int
) -> pa.Table:
    """Return pairs at or above ``threshold`` whose LSH ``buckets`` did not collide in any earlier ``band``."""
    results = []
    for left, right, scores in _iter_block_correlations(funds, block_size):
        meets_threshold = scores >= round(threshold * _SCORE_SCALE)
        rows, columns = np.nonzero(
            np.triu(meets_threshold) if right is left else meets_threshold
        )
        if len(rows):
            left_buckets = _to_matrix(left["buckets"])
            right_buckets = _to_matrix(right["buckets"])
            for band in range(funds["band"][0].as_py()):
                no_collision = left_buckets[rows, band] != right_buckets[columns, band]
                rows = rows[no_collision]
                columns = columns[no_collision]
        results.append(_build_pairs_table(left, right, scores, rows, columns))
    return pa.concat_tables(results)


def compute_hyperplane_signatures(
    series: pa.Array, bands: int, bits: int, seed: int
) -> pa.Array:
    """Compute random-hyperplane LSH signatures: one integer of ``bits`` sign bits per series and band."""
    vectors = _to_matrix(series)
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], bands * bits)
    )
    signatures = (vectors @ hyperplanes > 0).reshape(-1, bits) @ (1 << np.arange(bits))
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1, dtype=np.int32) * bands, signatures
    )


def assign_nearest_centroids(series: pa.Array, centroids: np.ndarray) -> pa.Array:
    """Return each series' nearest centroid (``cluster``) and its ``angle`` to that centroid."""
    angles = _compute_angles(series, centroids)
    return pa.StructArray.from_arrays(
        [angles.argmin(axis=1), angles.min(axis=1)], ["cluster", "angle"]
    )


def find_candidate_tiles(
    series: pa.Array,
    max_angles: pa.Array,
    centroids: np.ndarray,
    radii: np.ndarray,
    tile_counts: np.ndarray,
) -> pa.Array:
    """Return, for each series, the tiles that may contain a neighbor within its ``max_angles`` value.

    A cluster's members lie within its radius of the centroid and are no closer to any other centroid. By the
    triangle inequality, each property gives a lower bound on their angle to the query series.
    """
    angles = _compute_angles(series, centroids)
    lower_bounds = np.maximum(
        angles - radii, (angles - angles.min(axis=1, keepdims=True)) / 2
    )
    is_candidate = np.repeat(
        lower_bounds <= max_angles.to_numpy()[:, None] + _ANGLE_TOLERANCE,
        tile_counts,
        axis=1,
    )
    return pa.ListArray.from_arrays(
        np.append(0, is_candidate.sum(axis=1).cumsum()), np.nonzero(is_candidate)[1]
    )


def _compute_angles(series: pa.Array, centroids: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_to_matrix(series) @ centroids.T, -1, 1))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


def _blocks(funds: pa.Table, block_size: int) -> list[pa.Table]:
    """Sort a tile by ticker and split it into blocks. An empty tile yields one empty block."""
    sorted_funds = funds.sort_by("ticker")
    return [
        sorted_funds.slice(start, block_size)
        for start in range(0, max(len(sorted_funds), 1), block_size)
    ]


def _iter_block_correlations(
    funds: pa.Table, block_size: int
) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
    """Yield each block pair once with its correlation matrix. A block may be paired with itself."""
    side = funds["tile"].to_numpy() - funds["partner"].to_numpy()
    if side.any():
        block_pairs = product(
            _blocks(funds.filter(side < 0), block_size),
            _blocks(funds.filter(side > 0), block_size),
        )
    else:
        block_pairs = combinations_with_replacement(_blocks(funds, block_size), 2)
    num_days = len(funds["series"][0])
    for left, right in block_pairs:
        scores = np.rint(
            _to_matrix(left["series"], num_days)
            @ _to_matrix(right["series"], num_days).T
            * _SCORE_SCALE
        ).astype(np.int32)
        if right is left:
            scores = np.minimum(scores, scores.T)
            np.fill_diagonal(scores, _NO_SCORE)
        yield left, right, scores


def _top_k_per_row(
    left: pa.Table, right: pa.Table, scores: np.ndarray, k: int
) -> pa.Table:
    """Select each row's top ``k`` scores by repeated argmax. Ties resolve to the first column, the smallest ticker."""
    remaining = scores.copy(order="C")
    rows = np.arange(len(left))
    results = [_build_pairs_table(left, right, scores, rows[:0], rows[:0])]
    for _ in range(min(k, len(right) - (right is left))):
        columns = remaining.argmax(axis=1)
        remaining[rows, columns] = _NO_SCORE
        results.append(_build_pairs_table(left, right, scores, rows, columns))
    return pa.concat_tables(results)


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component. Edges must be given in both directions."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        labels = labels[labels]
    return labels


def _build_pairs_table(
    left: pa.Table,
    right: pa.Table,
    scores: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "ticker": left["ticker"].take(rows),
            "peer": right["ticker"].take(columns),
            "correlation": scores[rows, columns] / _SCORE_SCALE,
        }
    )
