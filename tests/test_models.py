"""Tests for the ML models, covering accuracy on held-out rows and data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundmill.market import Market
from fundmill.models.imputation import fill_missing_returns
from fundmill.plans import models, quality_sql, stages_sql
from fundmill.plans.common_sql import PRICES_CTES, RETURNS_CTES
from fundmill.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    daily_returns,
    read_rows,
    run_sql,
    write_tables,
)


def run(job, spark, data_dir: str) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas()


def query(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


def copy_with_modified_table(
    data_dir: str, output_dir, table: str, transform_row
) -> str:
    """Copy a data directory, applying ``transform_row`` to each row of ``table``, and return the new path."""
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    return write_tables(
        output_dir, **{**tables, table: [transform_row(*row) for row in tables[table]]}
    )


def test_fund_classifier_meets_held_out_accuracy_threshold(spark, large_sample_dir):
    funds = run(models.fund_class_model, spark, large_sample_dir)
    eligible = query(
        large_sample_dir,
        f"WITH {PRICES_CTES} SELECT cnpj FROM prices GROUP BY ALL HAVING count(*) >= 60",
    )
    assert sorted(funds.cnpj) == sorted(eligible.cnpj)
    assert (funds.held_out == funds.cnpj.str[-1].isin(["0", "5"])).all()
    assert funds.confidence.between(0, 1).all()
    held_out = funds[funds.held_out & funds.classe.notna()]
    assert (held_out.classe == held_out.predicted_classe).mean() >= 0.8


def test_held_out_labels_do_not_leak_into_fund_classifier(spark, sample_dir, tmp_path):
    def relabel(cnpj, name, classe, *rest):
        return cnpj, name, "other" if cnpj[-1] in "05" else classe, *rest

    modified_dir = copy_with_modified_table(
        sample_dir, tmp_path, "fund_register", relabel
    )
    assert_same_rows(
        *(
            models.fund_class_model(spark, input_dir).drop("classe")
            for input_dir in (sample_dir, modified_dir)
        )
    )


@pytest.mark.parametrize("market", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_style_clusters_converge_with_low_inertia(spark, request, market):
    data_dir = request.getfixturevalue(market)
    funds = run(models.fund_style_clusters, spark, data_dir)
    expected_features = run_sql(
        data_dir,
        f"""SELECT cnpj, ln(100 * sqrt(252) * stddev_samp(log_return)), corr(log_return, bench_return),
                   avg((log_return > 0)::INT)
            FROM ({stages_sql.SHARED_DATES}) WHERE benchmark_id = 'ibov'
            GROUP BY cnpj HAVING count(*) >= 120 AND stddev_samp(log_return) > 0""",
    )
    assert_same_rows(
        funds.drop(columns="cluster_id").itertuples(index=False), expected_features
    )
    features = funds[["log_volatility", "index_corr", "up_share"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(funds.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    inertia = (
        ((features - centroids.loc[funds.cluster_id].to_numpy()) ** 2).to_numpy().sum()
    )
    assert funds.cluster_id.between(0, 5).all()
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == funds.cluster_id
    ).mean() >= 0.98
    assert inertia <= 0.3 * features.size


def test_search_ranker_meets_held_out_accuracy_threshold(spark, large_sample_dir):
    predictions = run(models.search_ranker, spark, large_sample_dir)
    assert predictions.search_id.is_unique
    assert (predictions.confidence.isna() == predictions.predicted_cnpj.isna()).all()
    assert predictions.confidence.dropna().between(0, 1).all()
    labels = query(
        large_sample_dir,
        "SELECT DISTINCT search_id, cnpj FROM name_searches JOIN fund_register ON cnpj = chosen_cnpj",
    )
    held_out = predictions[predictions.held_out].merge(labels)
    is_correct = held_out.predicted_cnpj == held_out.cnpj
    assert is_correct.mean() >= 0.75
    assert (
        held_out.confidence[is_correct].mean() > held_out.confidence[~is_correct].mean()
    )


def test_held_out_labels_do_not_leak_into_search_ranker(spark, sample_dir, tmp_path):
    replacement_cnpj = read_rows(sample_dir, "fund_register")[0][0]
    modified_dir = copy_with_modified_table(
        sample_dir,
        tmp_path,
        "name_searches",
        lambda *row: (*row[:3], row[3] if row[0] % 5 else replacement_cnpj),
    )
    assert_same_rows(
        *(
            models.search_ranker(spark, input_dir)
            for input_dir in (sample_dir, modified_dir)
        )
    )


def test_volatility_forecast_beats_naive_baselines(spark, large_sample_dir):
    forecasts = run(models.volatility_forecast, spark, large_sample_dir)
    expected = run_sql(
        large_sample_dir,
        f"""WITH {RETURNS_CTES},
            v AS (SELECT cnpj, date_trunc('month', ref_date) AS month, 100 * sqrt(252) * stddev_samp(r) AS pct
                  FROM daily GROUP BY ALL HAVING count(*) >= 10 AND pct > 0.0001)
            SELECT a.cnpj, strftime(a.month, '%Y-%m'), b.pct, a.pct
            FROM v a JOIN v b ON a.cnpj = b.cnpj AND a.month = b.month + INTERVAL 1 MONTH
            WHERE a.month IN (SELECT DISTINCT month FROM v ORDER BY month DESC LIMIT 12)""",
    )
    assert_same_rows(
        forecasts.drop(columns="forecast_pct").itertuples(index=False), expected
    )

    def mean_abs_log_error(predicted) -> float:
        return np.abs(np.log(predicted / forecasts.actual_pct)).mean()

    assert mean_abs_log_error(forecasts.forecast_pct) <= min(
        mean_abs_log_error(forecasts.previous_pct),
        mean_abs_log_error(forecasts.actual_pct.median()) / 2,
    )


def test_target_month_prices_do_not_leak_into_volatility_forecast(
    spark, sample_dir, tmp_path
):
    last_month_start = max(
        row[2] for row in read_rows(sample_dir, "quotas") if row[2]
    ).replace(day=1)

    def perturb_price(row_id, cnpj, date, quota):
        return (
            row_id,
            cnpj,
            date,
            (
                quota**1.001
                if quota and quota > 0 and date and date > last_month_start
                else quota
            ),
        )

    modified_dir = copy_with_modified_table(
        sample_dir, tmp_path, "quotas", perturb_price
    )
    before, after = (
        run(models.volatility_forecast, spark, input_dir)
        for input_dir in (sample_dir, modified_dir)
    )
    merged = before.merge(after, on=["cnpj", "period"])
    assert (merged.actual_pct_x != merged.actual_pct_y).any()
    assert merged.forecast_pct_x.to_numpy() == pytest.approx(
        merged.forecast_pct_y.to_numpy()
    )


def test_closure_risk_meets_held_out_auc_threshold(spark, large_sample_dir):
    funds = run(models.closure_risk, spark, large_sample_dir)
    expected = run_sql(
        large_sample_dir,
        f"""WITH {PRICES_CTES}, aged AS (SELECT *, max(ref_date) OVER () - ref_date AS age FROM prices)
            SELECT cnpj, min(age) > 60, right(cnpj, 1)::INT % 2 = 0
            FROM aged GROUP BY cnpj HAVING bool_or(age BETWEEN 365 AND 395)""",
    )
    assert_same_rows(funds.drop(columns="risk").itertuples(index=False), expected)
    assert funds.risk.between(0, 1).all()
    held_out = funds[funds.held_out]
    pairwise_risk_diffs = (
        held_out.risk[held_out.closed].to_numpy()[:, None]
        - held_out.risk[~held_out.closed].to_numpy()
    )
    assert (np.sign(pairwise_risk_diffs).mean() + 1) / 2 >= 0.68


def test_prices_after_cutoff_do_not_leak_into_closure_risk(spark, sample_dir, tmp_path):
    cutoff = max(
        row[2] for row in read_rows(sample_dir, "quotas") if row[2]
    ) - timedelta(365)

    def inflate_price(row_id, cnpj, date, quota):
        return (
            row_id,
            cnpj,
            date,
            quota * 1.2 if quota and date and date > cutoff else quota,
        )

    modified_dir = copy_with_modified_table(
        sample_dir, tmp_path, "quotas", inflate_price
    )
    assert_same_rows(
        *(
            models.closure_risk(spark, input_dir)
            for input_dir in (sample_dir, modified_dir)
        )
    )


def test_return_imputation_beats_per_fund_median_baseline(spark, large_sample_dir):
    estimates = run(models.missing_return_model, spark, large_sample_dir)
    expected, medians = [], {}
    for cnpj, returns in daily_returns(large_sample_dir).items():
        if returns.count() >= 120:
            active_returns = returns.loc[
                returns.first_valid_index() : returns.last_valid_index()
            ]
            held_out = np.array(
                [date.day == 15 and cnpj[-1] in "05" for date in active_returns.index]
            )
            expected += [
                (cnpj, *row)
                for row in active_returns[held_out | active_returns.isna()].items()
            ]
            medians[cnpj] = active_returns[~held_out].median()
    assert_same_rows(
        estimates.drop(columns="predicted_return").itertuples(index=False), expected
    )
    assert np.isfinite(estimates.predicted_return).all()
    held_out = estimates.dropna()
    model_error, baseline_error = (
        (predicted - held_out.actual_return).abs().median()
        for predicted in (held_out.predicted_return, held_out.cnpj.map(medians))
    )
    assert model_error <= 0.75 * baseline_error


def test_held_out_returns_do_not_leak_into_imputation(spark, sample_dir):
    market = Market(spark, sample_dir)
    is_held_out = (F.dayofmonth("ref_date") == 15) & F.col("cnpj").rlike("[05]$")
    modified_df = market.fund_returns.withColumn(
        "log_return", F.when(is_held_out, 0.5).otherwise(F.col("log_return"))
    )
    before_df, after_df = (
        fill_missing_returns(returns_df, market.rates)
        for returns_df in (market.fund_returns, modified_df)
    )
    assert after_df.where("actual_return = 0.5").count() > 0
    assert_same_rows(after_df.drop("actual_return"), before_df.drop("actual_return"))


def test_anomaly_scores_are_high_for_spikes_and_low_for_rebounds(spark, sample_dir):
    scores = run(models.price_anomaly_scores, spark, sample_dir)
    jumps = query(sample_dir, quality_sql.PRICE_JUMPS)[
        ["cnpj", "ref_date", "kind", "prev_quota"]
    ]
    scores = scores.merge(jumps, how="left", validate="one_to_one")
    spikes = scores[scores.kind == "spike"]
    inliers = scores[scores.kind.isna() & (scores.quota > 0)]
    assert scores.score.between(0, 1).all()
    assert (scores.score[~(scores.quota > 0)] == 1).all()
    assert spikes.score.min() > 0.9
    assert spikes.expected_quota.to_numpy() == pytest.approx(
        spikes.prev_quota.to_numpy(), rel=0.1
    )
    assert scores.score[scores.kind == "rebound"].max() < 0.5
    assert (inliers.score > 0.5).mean() < 0.01


def test_single_training_class_is_predicted_for_all_funds(spark, awkward_dir, tmp_path):
    single_class_dir = copy_with_modified_table(
        awkward_dir,
        tmp_path,
        "fund_register",
        lambda cnpj, name, _, *rest: (cnpj, name, "x", *rest),
    )
    assert set(
        run(models.fund_class_model, spark, single_class_dir).predicted_classe
    ) == {"x"}


@pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (models.fund_class_model, "confidence"),
        (models.volatility_forecast, "forecast_pct"),
        (models.closure_risk, "risk"),
        (models.missing_return_model, "predicted_return"),
        (models.price_anomaly_scores, "score"),
    ],
)
def test_estimates_are_finite_for_constant_and_invalid_prices(
    spark, awkward_dir, job, estimate
):
    estimates = run(job, spark, awkward_dir)[estimate]
    assert len(estimates)
    assert np.isfinite(estimates).all()
