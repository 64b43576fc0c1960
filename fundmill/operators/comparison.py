"""Compares series with a benchmark on that benchmark's calendar.

Returns are computed before alignment, so a return on a date missing from the benchmark is dropped,
not carried forward to the next date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.finance import (
    BENCHMARK_IDS,
    MIN_VOLATILITY_PCT,
    annualized_return_pct,
    annualized_volatility_pct,
    finite_or_null,
    growth_pct,
    sharpe_ratio,
    zero_below,
)
from fundmill.operators.calendar import (
    join_all_benchmarks,
    join_assigned_benchmark,
    explode_benchmark_dates,
)
from fundmill.operators.correlation import correlation_matrix
from fundmill.operators.packing import pack_series
from fundmill.operators.requests import MEMBER_KEY, filter_to_window, windowed_returns
from fundmill.operators.returns import cumulative_return_pct
from fundmill.operators.skew import fan_out_join
from fundmill.operators.tiles import BLOCK_SIZE
from fundmill.sources.tables import create_local_dataframe

METRICS = ["volatility_pct", "sharpe", "annualized_return_pct", "total_return_pct"]


def filter_complete_dates(panel: DataFrame) -> DataFrame:
    """Keep only the dates on which every series in a request has a return, contiguous or not."""
    date_window = Window.partitionBy("request_id", "ref_date")
    with_counts = panel.withColumn("n_present", F.count("log_return").over(date_window))
    return with_counts.filter("n_present = n_series").drop("n_present")


def _split_by_date_rule(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into requests that keep all dates and those that keep complete dates; only the latter need a shuffle."""
    complete_only = F.col("best_start_date")
    return panel.filter(~complete_only), filter_complete_dates(
        panel.filter(complete_only)
    )


def build_observed_panel(
    members: DataFrame, returns: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Build a panel of each member's observed returns on the dates of its request."""
    all_dates, complete_dates = _split_by_date_rule(
        join_assigned_benchmark(windowed_returns(members, returns), benchmarks)
    )
    return all_dates.unionByName(complete_dates)


def build_aligned_panel(
    members: DataFrame, returns: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Build one row per member and benchmark date in its window, with null for missing returns.

    Each series is joined to its requests as a single row, bounded in size by the calendar, and then exploded.
    """
    has_return = F.isnotnull("log_return")
    # collect_list skips nulls, so default base_date to ref_date, which is inside any window containing the return.
    field_exprs = {
        "ref_date": "ref_date",
        "log_return": "log_return",
        "base_date": "coalesce(base_date, ref_date)",
    }
    list_aggs = (
        F.collect_list(F.when(has_return, F.expr(expr))).alias(name)
        for name, expr in field_exprs.items()
    )
    padded_returns = returns.unionByName(
        members.select("series_id"), allowMissingColumns=True
    )
    histories = fan_out_join(
        members,
        padded_returns.groupBy("series_id").agg(*list_aggs),
        ["series_id"],
        salt="request_id",
    )
    return filter_to_window(
        explode_benchmark_dates(histories, benchmarks, ["log_return", "base_date"])
    )


def build_cumulative_panel(panel: DataFrame) -> DataFrame:
    """Apply the date rule to `build_aligned_panel` output and add ``acc_return``, null on rows without a return."""
    acc_return = F.when(
        F.isnotnull("log_return"), cumulative_return_pct(MEMBER_KEY)
    ).alias("acc_return")
    output_cols = ["request_id", "series_id", "benchmark_id", "ref_date", "log_return"]
    all_dates, complete_dates = (
        df.select(*output_cols, acc_return) for df in _split_by_date_rule(panel)
    )
    return all_dates.unionByName(complete_dates)


def curves(cumulative_panel: DataFrame) -> DataFrame:
    """Select the cumulative return curves from `build_cumulative_panel` output."""
    is_benchmark = (F.col("series_id") == F.col("benchmark_id")).alias("is_benchmark")
    return cumulative_panel.select(
        "request_id", "series_id", "ref_date", is_benchmark, "acc_return"
    )


def _aggregate_moments(returns: DataFrame, *keys: str) -> DataFrame:
    return returns.groupBy(*keys).agg(
        F.count("log_return").alias("n_obs"),
        F.coalesce(F.sum("log_return"), F.lit(0.0)).alias("log_sum"),
        F.stddev_samp("log_return").alias("stddev"),
    )


def _with_metrics(moments: DataFrame) -> DataFrame:
    """Derive the metrics from a series' moments and its benchmark's ``n_dates`` and ``bench_sum``.

    The return is annualized over all benchmark dates, including those before the fund's inception.
    Volatility uses only the fund's own observations.
    """
    log_sum = F.col("log_sum")
    n_dates = F.col("n_dates")
    bench_pct = annualized_return_pct(F.col("bench_sum"), n_dates)
    return (
        moments.withColumn("total_return_pct", finite_or_null(growth_pct(log_sum)))
        .withColumn("annualized_return_pct", annualized_return_pct(log_sum, n_dates))
        .withColumn(
            "volatility_pct",
            zero_below(annualized_volatility_pct(F.col("stddev")), MIN_VOLATILITY_PCT),
        )
        .withColumn("excess_return_pct", F.col("annualized_return_pct") - bench_pct)
        .withColumn(
            "sharpe", sharpe_ratio(F.col("excess_return_pct"), F.col("volatility_pct"))
        )
    )


def details(members: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute metrics for every member, including those without returns. Requests with no dates are dropped."""
    padded_panel = panel.unionByName(members, allowMissingColumns=True)
    request_window = Window.partitionBy("request_id")
    is_benchmark = F.col("series_id") == F.col("benchmark_id")
    moments = _aggregate_moments(
        padded_panel, "request_id", "series_id", "benchmark_id"
    ).withColumns(
        {
            "n_dates": F.max(F.when(is_benchmark, F.col("n_obs"))).over(request_window),
            "bench_sum": F.max(F.when(is_benchmark, F.col("log_sum"))).over(
                request_window
            ),
        }
    )
    return _with_metrics(moments.filter("n_dates > 0"))


def correlations(
    members: DataFrame, panel: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the correlation matrix, including the benchmark, for each request with at least one date."""
    observed = pack_series(
        panel.filter("request_id IS NOT NULL AND series_id IS NOT NULL"),
        ["request_id", "series_id"],
    )
    # Reading the same rows and both arrays lets this branch reuse the shuffle, so the panel is computed only once.
    nonempty_requests = (
        observed.filter(F.size("days") + F.size("values") > 0)
        .select("request_id")
        .distinct()
    )
    packed = members.join(nonempty_requests, "request_id").join(
        observed, ["request_id", "series_id"], "left"
    )
    series = packed.select(
        "request_id",
        "series_id",
        F.coalesce("days", F.array()).alias("days"),
        F.coalesce("values", F.array()).alias("values"),
        F.ceil(F.col("n_series") / block_size).alias("n_blocks"),
    )
    cells = correlation_matrix(series, ["request_id"], "series_id")
    return cells.withColumnsRenamed({"id_a": "series_a", "id_b": "series_b"})


def screen_funds(
    register: DataFrame, fund_returns: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Compute metrics for every registered fund against each benchmark, and for the benchmarks themselves."""
    funds = register.select(
        "cnpj", F.explode(F.lit(list(BENCHMARK_IDS))).alias("benchmark_id")
    )
    fund_moments = _aggregate_moments(
        join_all_benchmarks(fund_returns, benchmarks), "cnpj", "benchmark_id"
    )
    registered = funds.join(
        fund_moments, ["cnpj", "benchmark_id"], "left"
    ).withColumnRenamed("cnpj", "series_id")

    # Add a placeholder row with a null return so that benchmarks with no dates still appear in the aggregate.
    bench_ids = create_local_dataframe(
        register.sparkSession, zip(BENCHMARK_IDS), "series_id string"
    )
    bench_moments = _aggregate_moments(
        benchmarks.unionByName(bench_ids, allowMissingColumns=True), "series_id"
    )
    bench_moments = bench_moments.withColumn("benchmark_id", F.col("series_id"))
    bench_totals = bench_moments.select(
        "benchmark_id",
        F.col("n_obs").alias("n_dates"),
        F.col("log_sum").alias("bench_sum"),
    )

    all_moments = registered.fillna(0, ["n_obs", "log_sum"]).unionByName(bench_moments)
    return _with_metrics(all_moments.join(F.broadcast(bench_totals), "benchmark_id"))
