"""Tests that numerical solutions and estimates satisfy their defining mathematical conditions."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fundmill.operators.twins import find_yearly_near_duplicates
from fundmill.plans import (
    fact_sheets,
    models,
    peers,
    portfolios,
    quality,
    reports_sql,
    stages_sql,
)
from fundmill.plans.common_sql import (
    IS_VALID_DATE,
    PRICES_CTES,
    RETURNS_CTES,
    IS_VALID_PRICE,
)
from tests.support import (
    assert_same_rows,
    daily_returns,
    day,
    collect_rows,
    run_sql,
    write_tables,
)


def read_price_histories(data_dir: str) -> dict[str, list[tuple]]:
    histories = defaultdict(list)
    for cnpj, date, quota in collect_rows(
        run_sql(data_dir, f"WITH {PRICES_CTES} SELECT * FROM prices ORDER BY ALL")
    ):
        histories[cnpj].append((date, quota))
    return histories


def weights_and_covariances(result_df, data_dir: str):
    returns = (
        run_sql(data_dir, reports_sql.REQUESTED_RETURNS)
        .to_pandas()
        .query("series_id != 'cdi'")
    )
    portfolio_by_request = dict(
        list(
            result_df.toArrow()
            .to_pandas()
            .sort_values("series_id")
            .groupby("request_id")
        )
    )
    for request_id, rows in returns.groupby("request_id"):
        aligned_returns = rows.pivot(
            index="ref_date", columns="series_id", values="log_return"
        ).dropna()
        if aligned_returns.shape[1] >= 2 and len(aligned_returns) >= 60:
            portfolio = portfolio_by_request.pop(request_id)
            weights = portfolio.weight.to_numpy()
            covariance = 252 * aligned_returns.cov().to_numpy() + 1e-6 * np.eye(
                aligned_returns.shape[1]
            )
            assert list(portfolio.series_id) == list(aligned_returns.columns)
            assert set(portfolio.n_dates) == {len(aligned_returns)}
            assert weights.min() >= 0
            assert weights.sum() == pytest.approx(1)
            assert portfolio.volatility_pct.to_numpy() == pytest.approx(
                100 * math.sqrt(weights @ covariance @ weights)
            )
            yield weights, covariance
    assert not portfolio_by_request


def test_min_variance_weights_satisfy_optimality_condition(spark, data_dir):
    for weights, covariance in weights_and_covariances(
        portfolios.min_variance_weights(spark, data_dir), data_dir
    ):
        assert (covariance @ weights).min() >= (weights @ covariance @ weights) * (
            1 - 1e-6
        )


def test_risk_parity_equalizes_risk_contributions(spark, data_dir):
    for weights, covariance in weights_and_covariances(
        portfolios.risk_parity_weights(spark, data_dir), data_dir
    ):
        contributions = weights * (covariance @ weights)
        assert contributions / contributions.mean() == pytest.approx(1)


def test_savings_yield_matches_bisection_root(spark, data_dir):
    expected = []
    for cnpj, history in read_price_histories(data_dir).items():
        payments = list(
            {
                (date.year, date.month): (date, quota)
                for date, quota in reversed(history)
            }.values()
        )
        end_date, end_quota = history[-1]
        end_value = sum(end_quota / quota for _, quota in payments)
        low = -1.0
        high = 1000.0
        for _ in range(100):
            mid = (low + high) / 2
            too_low = (
                sum((1 + mid) ** ((end_date - date).days / 365) for date, _ in payments)
                < end_value
            )
            low, high = (mid, high) if too_low else (low, mid)
        if len(payments) >= 12:
            expected.append((cnpj, len(payments), end_date, end_value, 100 * low))
    assert_same_rows(fact_sheets.savings_plan_yield(spark, data_dir), expected)


def test_ewma_volatility_is_numerically_stable_on_long_series(spark, tmp_path):
    rng = random.Random(5)
    quotas = [(0, "a", day("1990-01-01"), 1.0)]
    expected = []
    variance = None
    for row_id in range(1, 40_000):
        log_return = rng.gauss(0, 0.01)
        quotas.append(
            (
                row_id,
                "a",
                quotas[-1][2] + timedelta(1),
                quotas[-1][3] * math.exp(log_return),
            )
        )
        variance = (
            log_return**2
            if variance is None
            else 0.94 * variance + 0.06 * log_return**2
        )
        expected.append(("a", quotas[-1][2], 100 * math.sqrt(252 * variance)))
    assert_same_rows(
        fact_sheets.ewma_volatility(spark, write_tables(tmp_path, quotas=quotas)),
        expected,
    )


def test_factors_match_principal_components_of_correlation_matrix(spark, data_dir):
    returns = daily_returns(data_dir).tail(252)
    returns = returns.loc[:, returns.count() >= 240].fillna(0)
    returns = returns.loc[:, ((returns - returns.mean()) ** 2).sum() > 1e-20]
    eigenvalues, eigenvectors = np.linalg.eigh(returns.corr())
    expected = []
    for factor in (1, 2, 3):
        loadings = (
            eigenvectors[:, -factor]
            * math.sqrt(eigenvalues[-factor])
            * np.sign(eigenvectors[:, -factor].sum())
        )
        explained_variance_ratio = eigenvalues[-factor] / len(eigenvalues)
        expected += [
            (cnpj, factor, loading, explained_variance_ratio)
            for cnpj, loading in zip(returns, loadings, strict=True)
        ]
    assert_same_rows(models.return_factors(spark, data_dir), expected)


def test_garch_log_likelihood_reaches_grid_search_optimum_within_tolerance(
    spark, data_dir
):
    fits = {
        cnpj: rest
        for cnpj, *rest in collect_rows(models.garch_volatility(spark, data_dir))
    }
    grid = [(a / 100, b / 100) for a in range(100) for b in range(100 - a)]
    for cnpj, history in read_price_histories(data_dir).items():
        log_returns = np.diff(np.log([quota for _, quota in history]))
        if len(log_returns) < 252 or log_returns.var() <= 1e-20:
            continue
        n_obs, *fitted_params, log_likelihood, forecast_pct = fits.pop(cnpj)
        (alpha, beta), variance, reference_log_likelihoods = (
            np.array([fitted_params, *grid]).T,
            log_returns.var(),
            0,
        )
        for squared_residual in (log_returns - log_returns.mean()) ** 2:
            reference_log_likelihoods = reference_log_likelihoods - 0.5 * (
                np.log(variance) + squared_residual / variance
            )
            variance = (
                (1 - alpha - beta) * log_returns.var()
                + alpha * squared_residual
                + beta * variance
            )
        assert min(fitted_params) >= 0
        assert sum(fitted_params) <= 0.99
        assert (n_obs, log_likelihood, forecast_pct) == pytest.approx(
            (
                len(log_returns),
                reference_log_likelihoods[0],
                100 * math.sqrt(252 * variance[0]),
            )
        )
        assert log_likelihood >= reference_log_likelihoods.max() - 1
    assert not fits


def test_intervals_agree_with_a_larger_independent_bootstrap(spark, data_dir):
    result = collect_rows(models.return_intervals(spark, data_dir))
    assert_same_rows(models.return_intervals(spark, data_dir), result, tolerance=0)
    intervals = {cnpj: rest for cnpj, *rest in result}
    aligned_returns = (
        run_sql(data_dir, stages_sql.SHARED_DATES)
        .to_pandas()
        .query("benchmark_id == 'cdi'")
    )
    for cnpj, rows in aligned_returns.sort_values("ref_date").groupby("cnpj"):
        if len(rows) >= 120:
            excess_returns = 25200 * (rows.log_return - rows.bench_return).to_numpy()
            bootstrap_means = (
                np.random.default_rng(9)
                .choice(excess_returns, (10_000, len(excess_returns)))
                .mean(axis=1)
            )
            p2, p9, p91, p98 = np.percentile(bootstrap_means, [2, 9, 91, 98])
            n_obs, excess_pct, low_pct, high_pct = intervals.pop(cnpj)
            assert (n_obs, excess_pct) == pytest.approx(
                (len(excess_returns), excess_returns.mean())
            )
            assert p2 <= low_pct <= p9
            assert p91 <= high_pct <= p98
    assert not intervals


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    statement = f"""WITH {RETURNS_CTES}
        SELECT classe, ref_date, r FROM daily JOIN fund_register USING (cnpj) WHERE classe IS NOT NULL"""
    for classe, date, value in collect_rows(run_sql(data_dir, statement)):
        groups[classe, f"{date:%Y-%m}"].append(value)
        groups[classe, "all"].append(value)
    for classe, period, n_obs, *quantiles in collect_rows(
        peers.return_quantiles(spark, data_dir)
    ):
        values = np.sort(groups.pop((classe, period)))
        assert n_obs == len(values)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            ranks = np.flatnonzero(np.abs(values - quantile) < 1e-15) + 1
            assert np.abs(ranks - probability * n_obs).min() <= 0.01 * n_obs + 1
    assert not groups


def test_sketch_fund_counts_are_exact_at_low_cardinality(spark, data_dir):
    cnpjs_by_month = defaultdict(list)
    for cnpj, date in collect_rows(
        run_sql(
            data_dir,
            f"SELECT cnpj, ref_date FROM quotas WHERE {IS_VALID_DATE} AND {IS_VALID_PRICE}",
        )
    ):
        cnpjs_by_month[date.year * 12 + date.month - 1].append(cnpj)

    def count_distinct_funds(month: int, window_months: float) -> int:
        return len(
            {
                cnpj
                for other_month, ids in cnpjs_by_month.items()
                if 0 <= month - other_month < window_months
                for cnpj in ids
            }
        )

    expected = [
        (
            f"{month // 12}-{month % 12 + 1:02d}",
            len(ids),
            count_distinct_funds(month, 1),
            count_distinct_funds(month, 12),
            count_distinct_funds(month, math.inf),
        )
        for month, ids in cnpjs_by_month.items()
    ]
    assert_same_rows(quality.active_funds(spark, data_dir), expected)


def test_duplicate_rows_do_not_change_sketch_estimates_at_high_cardinality(
    spark, tmp_path
):
    rows = [(i, f"fund {i}", day("2020-01-02"), 1.0) for i in range(100_000)]
    (baseline,) = quality.active_funds(
        spark, write_tables(tmp_path / "once", quotas=rows)
    ).collect()
    (with_duplicates,) = quality.active_funds(
        spark, write_tables(tmp_path / "twice", quotas=rows[::-1] + rows)
    ).collect()
    assert baseline.funds_month == pytest.approx(100_000, rel=0.05)
    assert baseline[2:] == with_duplicates[2:]


@pytest.mark.parametrize("market", ["large_sample_dir", "awkward_dir"])
def test_near_duplicate_search_has_no_false_positives_and_high_recall(
    spark, request, market
):
    data_dir = request.getfixturevalue(market)
    expected_pairs = {}
    for year, returns in daily_returns(data_dir).groupby(lambda date: date.year):
        for a, b in zip(
            *np.nonzero(np.triu(returns.corr(min_periods=200) >= 0.995, 1)), strict=True
        ):
            aligned_returns = returns.iloc[:, [a, b]].dropna()
            expected_pairs[(year, *aligned_returns.columns)] = (
                len(aligned_returns),
                aligned_returns.corr().iloc[0, 1],
            )
    actual_pairs = collect_rows(peers.yearly_twins(spark, data_dir))
    assert_same_rows(
        actual_pairs,
        [(*key, *expected_pairs[key]) for key in {row[:3] for row in actual_pairs}],
    )
    assert len(actual_pairs) >= 0.9 * len(expected_pairs) > 0


def test_near_duplicates_are_found_despite_partial_overlap_and_a_volatile_quarter(
    spark,
):
    rng = np.random.default_rng(0)
    dates = np.busday_offset("2019-01-02", np.arange(259))
    tables, cases = [], {}
    for pair_id, (start_offset, end_offset, volatile_quarter) in enumerate(
        list(product((0, 20, 29), (0, 25), range(4))) * 20
    ):
        returns_a = rng.standard_normal(len(dates)) * np.where(
            np.arange(len(dates)) // 65 == volatile_quarter, 4, 1
        )
        noise = rng.standard_normal(len(dates))
        overlap = slice(start_offset, len(dates) - end_offset)
        noise -= np.polyval(
            np.polyfit(returns_a[overlap], noise[overlap], 1), returns_a
        )
        returns_b = returns_a + noise * returns_a[overlap].std() / noise[
            overlap
        ].std() * math.tan(math.acos(0.9951))
        for side, values, observed_days in (
            ("a", returns_a, slice(start_offset, None)),
            ("b", returns_b, slice(len(dates) - end_offset)),
        ):
            ids = [f"{pair_id}{side}"] * len(dates[observed_days])
            tables.append(
                pa.table(
                    {
                        "cnpj": ids,
                        "ref_date": dates[observed_days],
                        "log_return": values[observed_days],
                    }
                )
            )
        cases[f"{pair_id}a", f"{pair_id}b"] = start_offset, end_offset
    actual_pairs = {
        row[1:3]
        for row in collect_rows(
            find_yearly_near_duplicates(
                spark.createDataFrame(pa.concat_tables(tables).combine_chunks())
            )
        )
    }
    assert actual_pairs <= set(cases)
    assert (
        min(
            Counter(cases[pair] for pair in actual_pairs)[case]
            for case in cases.values()
        )
        >= 0.9 * 80
    )


@pytest.mark.parametrize("block_size", [512, 16])
def test_all_near_duplicates_are_found_despite_gaps_within_the_year(spark, block_size):
    rng = np.random.default_rng(0)
    dates = np.busday_offset("2019-01-02", np.arange(259))
    gaps = {
        f"{length} days": (np.r_[110 : 110 + length], []) for length in (10, 20, 30, 45)
    } | {
        "both funds": (np.r_[55:75], np.r_[185:205]),
        "every quarter": ([], np.r_[20:30, 90:100, 150:160, 220:230]),
        "every week": ([], np.r_[2:255:5]),
    }
    tables, cases, expected_pairs = [], {}, []
    for pair_id, (case, volatile_quarter) in enumerate(
        list(product(gaps, range(5))) * 8
    ):
        returns_a = rng.standard_normal(len(dates)) * np.where(
            np.arange(len(dates)) // 65 == volatile_quarter, 4, 1
        )
        observed_days_per_fund = [
            np.setdiff1d(np.arange(len(dates)), gap) for gap in gaps[case]
        ]
        noise = rng.standard_normal(len(dates))
        overlap = np.intersect1d(*observed_days_per_fund)
        noise -= np.polyval(
            np.polyfit(returns_a[overlap], noise[overlap], 1), returns_a
        )
        returns_b = returns_a + noise * returns_a[overlap].std() / noise[
            overlap
        ].std() * math.tan(math.acos(0.9951))
        for side, values, observed_days in zip(
            "ab", (returns_a, returns_b), observed_days_per_fund, strict=True
        ):
            ids = [f"{pair_id}{side}"] * len(observed_days)
            tables.append(
                pa.table(
                    {
                        "cnpj": ids,
                        "ref_date": dates[observed_days],
                        "log_return": values[observed_days],
                    }
                )
            )
        cases[f"{pair_id}a"] = case
        expected_pairs.append(
            (2019, f"{pair_id}a", f"{pair_id}b", len(overlap), 0.9951)
        )
    actual_pairs = collect_rows(
        find_yearly_near_duplicates(
            spark.createDataFrame(pa.concat_tables(tables).combine_chunks()), block_size
        )
    )
    assert Counter(cases[row[1]] for row in actual_pairs) == Counter(cases.values())
    assert_same_rows(actual_pairs, expected_pairs)
