"""Pearson correlations between packed series, using pairwise-complete observations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fundmill.functions.finance import MIN_SUM_OF_SQUARES
from fundmill.operators.packing import as_matrix
from fundmill.operators.tiles import Tile, map_tiles

PAIRS_SCHEMA = "id_a string, id_b string, n_obs bigint, corr double"

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-4
_PAIRS_PER_PASS = 64


def centre_rows(series: np.ndarray) -> np.ndarray:
    """Subtract each row's mean and fill missing values with 0."""
    present = ~np.isnan(series)
    filled = np.where(present, series, 0.0)
    means = filled.sum(axis=1) / np.maximum(present.sum(axis=1), 1)
    return (filled - means[:, None]) * present


def _two_pass_sums(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    missing = np.isnan(left) | np.isnan(right)
    x = centre_rows(np.where(missing, np.nan, left))
    y = centre_rows(np.where(missing, np.nan, right))
    return (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)


def _unique_mask_rows(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows of a mask as 0/1 floats, and each input row's index into them."""
    first_row_by_mask = {}
    first_rows = [
        first_row_by_mask.setdefault(mask.tobytes(), row)
        for row, mask in enumerate(present)
    ]
    unique_rows = list(first_row_by_mask.values())
    return present[unique_rows].astype(float), np.searchsorted(unique_rows, first_rows)


def correlate_tile(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return left-by-right matrices of shared day counts and correlations (NaN if either series is constant).

    Multiplying by the presence masks computes the sums for all pairs at once. Masks are deduplicated, so
    only one matrix product is large when calendars match. The few pairs where the one-pass formula is
    unstable, such as a fund with stale prices on the shared days, are recomputed in two passes.
    """
    series = as_matrix(tile.rows)
    x = centre_rows(series[tile.left])
    y = centre_rows(series[tile.right])
    present = ~np.isnan(series)
    (has_x, mask_idx_x), (has_y, mask_idx_y) = _unique_mask_rows(
        present[tile.left]
    ), _unique_mask_rows(present[tile.right])

    n_obs = (has_x @ has_y.T)[mask_idx_x][:, mask_idx_y]
    divisor = np.maximum(n_obs, 1)
    sum_x = (x @ has_y.T)[:, mask_idx_y]
    sum_y = (has_x @ y.T)[mask_idx_x]
    raw_xx = ((x * x) @ has_y.T)[:, mask_idx_y]
    raw_yy = (has_x @ (y * y).T)[mask_idx_x]
    xx = raw_xx - sum_x**2 / divisor
    yy = raw_yy - sum_y**2 / divisor
    xy = x @ y.T - sum_x * sum_y / divisor

    unstable = np.argwhere(
        (n_obs > 1)
        & ((xx < _CANCELLATION_LIMIT * raw_xx) | (yy < _CANCELLATION_LIMIT * raw_yy))
    )
    for start in range(0, len(unstable), _PAIRS_PER_PASS):
        i, j = unstable[start : start + _PAIRS_PER_PASS].T
        xx[i, j], yy[i, j], xy[i, j] = _two_pass_sums(
            series[tile.left[i]], series[tile.right[j]]
        )

    is_defined = (n_obs > 1) & (xx > MIN_SUM_OF_SQUARES) & (yy > MIN_SUM_OF_SQUARES)
    return n_obs.astype(np.int64), np.clip(
        xy / np.sqrt(np.where(is_defined, xx * yy, np.nan)), -1, 1
    )


def find_qualifying_pairs(
    tile: Tile, key: str, min_obs: int, min_corr: float | None
) -> dict:
    """Return a tile's pairs that meet both thresholds, as `PAIRS_SCHEMA` columns. Runs within a task."""
    n_obs, corr = correlate_tile(tile)
    has_min_obs = n_obs >= min_obs
    cells, lower, higher = tile.pairs(
        has_min_obs if min_corr is None else has_min_obs & (corr >= min_corr)
    )
    return _pair_columns(tile, key, lower, higher, n_obs[cells], corr[cells])


def find_correlated_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    key: str,
    min_obs: int = 0,
    min_corr: float | None = None,
) -> DataFrame:
    """Return ``n_obs`` and ``corr`` for each group's pairs that meet both thresholds, with ``id_a`` before ``id_b``."""
    return map_tiles(
        members,
        group_cols,
        key,
        lambda tile: find_qualifying_pairs(tile, key, min_obs, min_corr),
        PAIRS_SCHEMA,
    )


def correlation_matrix(
    members: DataFrame, group_cols: Sequence[str], key: str
) -> DataFrame:
    """Return each group's full matrix as `PAIRS_SCHEMA` rows, including both triangles and the diagonal."""

    def compute_cells(tile: Tile) -> dict:
        n_obs, corr = correlate_tile(tile)
        cells, lower, higher = tile.pairs(np.ones_like(n_obs, bool))
        parts = [
            (lower, higher, n_obs[cells], corr[cells]),
            (higher, lower, n_obs[cells], corr[cells]),
        ]
        if tile.on_diagonal:
            parts.append(
                (tile.left, tile.left, n_obs.diagonal(), np.sign(corr.diagonal()))
            )
        return _pair_columns(tile, key, *map(np.concatenate, zip(*parts, strict=True)))

    return map_tiles(members, group_cols, key, compute_cells, PAIRS_SCHEMA)


def _pair_columns(
    tile: Tile,
    key: str,
    a: np.ndarray,
    b: np.ndarray,
    n_obs: np.ndarray,
    corr: np.ndarray,
) -> dict:
    ids = tile.rows[key]
    return {
        "id_a": ids.take(a),
        "id_b": ids.take(b),
        "n_obs": n_obs,
        "corr": np.ma.masked_invalid(corr),
    }
