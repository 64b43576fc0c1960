"""Impute a fund's missing returns from other funds' same-day returns using a factor model."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.models.factors import (
    collect_epoch_days,
    compute_gram_matrices,
    extract_leading_factors,
)
from fundmill.operators.calendar import filter_to_benchmark_dates
from fundmill.operators.packing import iter_matrix_slices, pack_series
from fundmill.scratch import materialize

MIN_DAYS = 120
N_FACTORS = 10
# The first pass fills missing returns with the fund's median; later passes use the previous pass's estimates.
N_PASSES = 2

# Clip returns at this many median absolute deviations (MADs), so a data entry error cannot become a factor.
_OUTLIER_LIMIT = 8
_L2_PENALTY = 0.02

YearlyFactors = Sequence[tuple[slice, np.ndarray]]


def _median_and_mad(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    median = np.nanmedian(returns, axis=1, keepdims=True)
    return median, np.nanmedian(np.abs(returns - median), axis=1, keepdims=True)


def _impute_standardized_returns(
    returns: np.ndarray, model: YearlyFactors
) -> np.ndarray:
    """Standardize each fund's returns by median and MAD, and impute missing values from ``model``.

    For each year, a ridge regression on the fund's observed days estimates its factor exposures.
    """
    median, mad = _median_and_mad(returns)
    scores = np.nan_to_num((returns - median) / np.where(mad > 0, mad, np.inf))
    scores = scores.clip(-_OUTLIER_LIMIT, _OUTLIER_LIMIT)
    is_observed = ~np.isnan(returns)
    for year, factors in model:
        gram_matrices = np.tensordot(
            is_observed[:, year], factors[:, :, None] * factors[:, None, :], 1
        )
        ridge = _L2_PENALTY * np.eye(factors.shape[1])
        exposures = np.linalg.solve(
            gram_matrices + ridge, (scores[:, year] @ factors)[:, :, None]
        )[:, :, 0]
        scores[:, year] = np.where(
            is_observed[:, year], scores[:, year], exposures @ factors.T
        )
    return scores


def _fit_yearly_factors(packed: DataFrame, days: np.ndarray) -> YearlyFactors:
    _, year_starts = np.unique(
        days.astype("datetime64[D]").astype("datetime64[Y]"), return_index=True
    )
    years = [slice(*bounds) for bounds in pairwise([*year_starts, len(days)])]
    model = []
    for _ in range(N_PASSES):
        gram_matrices = compute_gram_matrices(
            packed, days, partial(_impute_standardized_returns, model=model), years
        )
        model = [
            (year, extract_leading_factors(gram, N_FACTORS)[1])
            for year, gram in zip(years, gram_matrices, strict=True)
        ]
    return model


def fill_missing_returns(returns: DataFrame, rates: DataFrame) -> DataFrame:
    """Impute missing business-day returns between each fund's first and last observation.

    To measure accuracy, returns on the 15th of each month are held out for funds whose id ends in
    0 or 5. Those rows also include the ``actual_return``.
    """
    fund_window = Window.partitionBy("cnpj")
    epoch_day = F.unix_date("ref_date")
    is_held_out = (F.dayofmonth("ref_date") == 15) & F.right("cnpj", F.lit(1)).isin(
        "0", "5"
    )
    observed = (
        filter_to_benchmark_dates(returns, rates)
        .withColumns(
            {
                "first_day": F.min(epoch_day).over(fund_window),
                "last_day": F.max(epoch_day).over(fund_window),
            }
        )
        .withColumn("n_obs", F.count("*").over(fund_window))
        .filter(F.col("n_obs") >= MIN_DAYS)
    )
    days = collect_epoch_days(rates)
    packed = materialize(
        pack_series(observed.filter(~is_held_out), ["cnpj", "first_day", "last_day"])
    )
    model = _fit_yearly_factors(packed, days)

    def impute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for funds, matrix in iter_matrix_slices(batches, days):
            median, mad = _median_and_mad(matrix)
            active = (funds["first_day"].to_numpy()[:, None] <= days) & (
                days <= funds["last_day"].to_numpy()[:, None]
            )
            fund_idx, day_idx = np.nonzero(active & np.isnan(matrix))
            yield pa.record_batch(
                {
                    "cnpj": funds["cnpj"].take(fund_idx),
                    "ref_date": pa.array(days[day_idx], pa.date32()),
                    "predicted_return": (
                        median + mad * _impute_standardized_returns(matrix, model)
                    )[fund_idx, day_idx],
                }
            )

    predicted = packed.mapInArrow(
        impute_batches, "cnpj string, ref_date date, predicted_return double"
    )
    actual = observed.filter(is_held_out).select(
        "cnpj", "ref_date", F.col("log_return").alias("actual_return")
    )
    # A fund whose returns are all held out has no predictions, so default to 0.
    return actual.join(predicted, ["cnpj", "ref_date"], "full").fillna(
        0.0, "predicted_return"
    )
