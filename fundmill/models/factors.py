"""Principal component analysis of fund returns.

The funds-by-funds correlation matrix grows quadratically with the number of funds, but has the same
nonzero eigenvalues as the days-by-days Gram matrix. The Gram matrix spans at most a year and is a
sum over funds, so Spark aggregates it and only that small matrix is decomposed on the driver.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.finance import MIN_SUM_OF_SQUARES, TRADING_DAYS
from fundmill.operators.correlation import centre_rows
from fundmill.operators.packing import iter_matrix_slices, pack_series
from fundmill.scratch import materialize

N_FACTORS = 3
MIN_DAYS = 240

_RANK_TOLERANCE = 1e-10


def compute_gram_matrices(
    packed: DataFrame,
    days: np.ndarray,
    scale_fn: Callable[[np.ndarray], np.ndarray],
    periods: Sequence[slice],
) -> list[np.ndarray]:
    """Compute the Gram matrix ``Z'Z`` over all funds for each period of ``days``.

    ``Z`` holds the scaled returns with a column of ones appended.
    """
    widths = [len(days[period]) + 1 for period in periods]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((width, width)) for width in widths]
        for _, returns in iter_matrix_slices(batches, days):
            scaled = scale_fn(returns)
            for total, period in zip(sums, periods, strict=True):
                block = np.column_stack([scaled[:, period], np.ones(len(scaled))])
                total += block.T @ block
        for index, (total, width) in enumerate(zip(sums, widths, strict=True)):
            yield pa.record_batch(
                {
                    "period": np.full(width, index),
                    "row": np.arange(width),
                    "sums": list(total),
                }
            )

    gram_rows = (
        packed.select("days", "values")
        .mapInArrow(
            compute_partial_sums, "period bigint, row bigint, sums array<double>"
        )
        .groupBy("period", "row")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
    )
    gram_matrices = [np.zeros((width, width)) for width in widths]
    for period, row, sums in gram_rows.collect():
        gram_matrices[period][row] = sums.toArray()
    return gram_matrices


def extract_leading_factors(
    gram_matrix: np.ndarray, n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratio and daily values of each leading factor.

    Each factor's sign is chosen so that its loadings sum to a non-negative value across funds.
    """
    day_gram = gram_matrix[:-1, :-1]
    daily_totals = gram_matrix[-1, :-1]
    eigenvalues, eigenvectors = np.linalg.eigh(day_gram)
    leading_idx = np.flatnonzero(eigenvalues > _RANK_TOLERANCE * day_gram.trace())[
        ::-1
    ][:n_factors]
    factors = eigenvectors[:, leading_idx]
    return eigenvalues[leading_idx] / day_gram.trace(), factors * np.where(
        daily_totals @ factors < 0, -1, 1
    )


def collect_epoch_days(calendar: DataFrame) -> np.ndarray:
    """Collect a benchmark's dates as sorted days since the Unix epoch, the format used by packed series."""
    return np.array(
        sorted(row[0] for row in calendar.select(F.unix_date("ref_date")).collect()),
        np.int32,
    )


def _to_unit_length(returns: np.ndarray) -> np.ndarray:
    """Centre and L2-normalize each row so that dot products between rows are correlations.

    Missing returns are treated as 0. Zero-variance rows become all zeros.
    """
    deviations = centre_rows(np.nan_to_num(returns))
    sum_of_squares = (deviations**2).sum(axis=1, keepdims=True)
    return deviations / np.sqrt(
        np.where(sum_of_squares > MIN_SUM_OF_SQUARES, sum_of_squares, np.inf)
    )


def compute_factor_loadings(returns: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each fund's correlation with the leading principal components of the latest year's returns."""
    days = collect_epoch_days(rates)[-TRADING_DAYS:]
    latest_year_returns = returns.filter(F.unix_date("ref_date").isin(days.tolist()))
    packed = materialize(
        pack_series(latest_year_returns, ["cnpj"]).filter(F.size("days") >= MIN_DAYS)
    )
    (gram_matrix,) = compute_gram_matrices(packed, days, _to_unit_length, [slice(None)])
    variance_ratios, factors = extract_leading_factors(gram_matrix, N_FACTORS)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for funds, matrix in iter_matrix_slices(batches, days):
            scaled = _to_unit_length(matrix)
            fund_idx, factor_idx = np.nonzero(
                np.outer(scaled.any(axis=1), variance_ratios)
            )
            yield pa.record_batch(
                {
                    "cnpj": funds["cnpj"].take(fund_idx),
                    "factor": (factor_idx + 1).astype(np.int32),
                    "loading": (scaled @ factors)[fund_idx, factor_idx],
                    "explained_share": variance_ratios[factor_idx],
                }
            )

    return packed.mapInArrow(
        compute_loadings,
        "cnpj string, factor int, loading double, explained_share double",
    )
