"""What all jobs owe: a result on empty tables, and plans that would hold on a cluster."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from fundmill.jobs import discover_jobs
from fundmill.market import Market
from fundmill.plans import fact_sheets, loading, reports
from fundmill.reports import Reports
from tests.support import write_tables

JOBS_MARKDOWN = (Path(__file__).parents[1] / "JOBS.md").read_text()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def warehouse_dir(spark, sample_dir):
    return loading.open_warehouse(
        spark, sample_dir, None, "fund_register", "quotas", "cdi_rates"
    ).path


@pytest.fixture
def plan_of(capsys):
    def explain(result, mode: str = "simple") -> str:
        result.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", discover_jobs().values())
def test_job_runs_on_empty_tables_with_its_documented_columns_and_joins_only_on_keys(
    spark, empty_dir, plan_of, monkeypatch, job
):
    write, plans = DataFrameWriter.parquet, []

    def note_plan_and_write(writer, *arguments, **options):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", note_plan_and_write)
    result = job(spark, empty_dir)
    (entry,) = (
        line
        for line in JOBS_MARKDOWN.splitlines()
        if line.startswith(f"| `{job.__name__}` |")
    )
    assert entry.endswith(f"| {', '.join(result.columns)} |")
    plan = "".join([*plans, plan_of(result)])
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    lists_benchmarks = result.columns[:2] == ["benchmark_id", "series_id"]
    assert len(result.collect()) == (2 if lists_benchmarks else 0)


def test_resent_prices_are_combined_before_the_first_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.gain_or_loss(spark, sample_dir))
    assert plan.rindex("Exchange") < plan.index("partial_max_by")


@pytest.mark.parametrize(
    "job",
    [
        reports.gain_or_loss,
        fact_sheets.ewma_volatility,
        fact_sheets.drawdown_episodes,
        fact_sheets.tail_risk,
    ],
)
def test_per_fund_job_shuffles_a_warehouse_once_and_needs_no_python(
    spark, warehouse_dir, plan_of, job
):
    plan = plan_of(job(spark, warehouse_dir))
    assert plan.count("Exchange") == 1
    assert "Arrow" not in plan


def test_a_single_request_reads_only_its_funds_and_months(
    spark, sample_dir, warehouse_dir, plan_of
):
    asked = Reports.ask(
        Market(spark, sample_dir, warehouse_dir), ["a", "b"], "2019-03-04", "2019-05-31"
    )
    filters = [
        line
        for line in plan_of(asked.returns(), "formatted").splitlines()
        if "Filters:" in line
    ]
    assert any(
        "In(cnpj, [a,b])" in line and "GreaterThanOrEqual(ref_date,2019-02-26)" in line
        for line in filters
    )
    assert any(
        line.startswith("PartitionFilters")
        and ">= 201902" in line
        and "<= 201905" in line
        for line in filters
    )
