"""Tests for return, performance and comparison reports on a six-day dataset with hand-calculated results."""

import pytest

from fundmill.market import Market
from fundmill.plans import reports, stages
from fundmill.reports import Reports
from tests.support import assert_same_rows, day, write_tables

DAYS = [
    day(text)
    for text in (
        "2019-12-27",
        "2019-12-30",
        "2019-12-31",
        "2020-01-02",
        "2020-01-03",
        "2020-02-03",
    )
]
PRICES = {
    "A": [100, 110, 99, 108.9, 108.9, 119.79],
    "B": [None, None, 50, 51, None, 48.45],
}
INDEX = [1000, 1010, None, 1030.2, 1019.898, 1040.29596]
RATES = [4.4, 4.4, 4.4, 4.4, 4.4, 4.15]


def pair_with_dates(values: list) -> list[tuple]:
    return [
        (date, value)
        for date, value in zip(DAYS, values, strict=True)
        if value is not None
    ]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    prices = [
        (cnpj, *row)
        for cnpj, values in PRICES.items()
        for row in pair_with_dates(values)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("six_days"),
        quotas=[(row_id, *row) for row_id, row in enumerate(prices)],
        index_prices=pair_with_dates(INDEX),
        cdi_rates=pair_with_dates(RATES),
        fund_register=[(cnpj, f"ALFA {cnpj}", None, None, 0.0, 0.0) for cnpj in PRICES],
    )
    return Market(spark, data_dir)


def collect_column(df, column_name: str) -> list:
    return [row[column_name] for row in df.orderBy("ref_date").collect()]


@pytest.mark.parametrize(
    ("start", "nav"),
    [
        ("all", [1, 1.1, 0.99, 1.089, 1.089, 1.1979]),
        ("2019-12-31", [0.9, 0.99, 0.99, 1.089]),
        ("2020-01-09", [1.1]),
        ("2020-01-10", [1]),
    ],
)
def test_first_return_lookback_is_limited_to_six_days(market, start, nav):
    assert collect_column(
        Reports.ask(market, "A", start).returns(), "nav"
    ) == pytest.approx(nav)


def test_rate_accrues_on_first_day(market):
    nav = collect_column(Reports.ask(market, "cdi").returns(), "nav")
    assert (nav[0], nav[-1]) == pytest.approx((1.000171, 1.001016), abs=1e-6)


def test_invalid_prices_are_treated_as_unchanged(spark, tmp_path):
    quotas = [
        (index, "A", DAYS[index], quota)
        for index, quota in enumerate([10, None, 11, 0, 12.1])
    ]
    data_dir = write_tables(tmp_path, quotas=quotas)
    assert collect_column(
        stages.daily_factor(spark, data_dir), "d_factor"
    ) == pytest.approx([1, 1, 1.1, 1, 1.1])
    assert collect_column(
        reports.series_returns(spark, data_dir), "nav"
    ) == pytest.approx([1, 1, 1.1, 1.1, 1.21])


def test_extreme_prices_produce_finite_log_returns(spark, tmp_path):
    quotas = [
        (index, "A", DAYS[index], quota)
        for index, quota in enumerate([1e300, 1e-300, 1e300])
    ]
    returns_df = reports.series_returns(spark, write_tables(tmp_path, quotas=quotas))
    assert collect_column(returns_df, "log_return") == pytest.approx(
        [0, -1381.551056, 1381.551056]
    )


def test_performance_table_has_all_twelve_months(market):
    assert_same_rows(
        Reports.ask(market, "A").performance_table().drop("request_id"),
        [
            ("A", 2019, "ALFA", *[None] * 11, -1.0, -1.0),
            ("A", 2020, "ALFA", 10.0, 10.0, *[None] * 10, 21.0),
        ],
    )


def test_returns_on_dates_missing_from_benchmark_are_excluded(market):
    comparison_df = Reports.ask(market, "A", benchmark="ibov").versus_benchmark()
    assert collect_column(comparison_df, "fund_pct") == pytest.approx(
        [0, 10, 21, 21, 33.1]
    )
    assert collect_column(comparison_df, "bench_pct") == pytest.approx(
        [0, 1, 3.02, 1.9898, 4.029596]
    )
    assert collect_column(comparison_df, "above") == [False, True, True, True, True]


def test_curve_is_null_in_a_gap_and_resumes_after_it(market):
    curve_df = Reports.ask(market, "B").curves().filter("NOT is_benchmark")
    assert collect_column(curve_df, "acc_return") == pytest.approx(
        [None, None, 0, 2, None, -3.1]
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {},
            [
                ("A", "ALFA", 6, 6, 128.806101, 1525.796956, 196536.3148, 19.79),
                ("B", "ALFA", 6, 3, 58.246596, -1.334230, -73.3560, -3.1),
                ("cdi", "CDI", 6, 6, 0.006166, 0.0, 4.3583, 0.101623),
            ],
        ),
        (
            {"best_start_date": True},
            [
                ("A", "ALFA", 3, 3, 183.917730, 700.433265, 128826.4129, 8.9),
                ("B", "ALFA", 3, 3, 58.246596, -1.669069, -92.9010, -3.1),
                ("cdi", "CDI", 3, 3, 0.008720, 0.0, 4.3166, 0.050323),
            ],
        ),
        (
            {"benchmark": "ibov"},
            [
                ("A", "ALFA", 5, 5, 82.870543, 2188628.527836, 181373467.7296, 33.1),
                ("B", "ALFA", 5, 2, 79.804974, -8.920264, -79.5488, -3.1),
                ("ibov", "IBOV", 5, 5, 20.578370, 0.0, 632.3326, 4.029596),
            ],
        ),
    ],
)
def test_comparison_details(market, options, expected):
    assert_same_rows(
        Reports.ask(market, ["A", "B"], **options).details().drop("request_id"),
        expected,
        tolerance=2e-5,
    )


@pytest.mark.parametrize(
    ("benchmark_id", "expected"),
    [
        (
            "cdi",
            [("A", "B", -0.247754), ("A", "cdi", -0.393748), ("B", "cdi", 0.962902)],
        ),
        ("ibov", [("A", "B", None), ("A", "ibov", 0.910270), ("B", "ibov", None)]),
    ],
)
def test_correlation_is_null_for_zero_variance_on_overlapping_dates(
    market, benchmark_id, expected
):
    correlations_df = Reports.ask(
        market, ["A", "B"], benchmark=benchmark_id
    ).correlations()
    assert_same_rows(
        correlations_df.filter("series_a < series_b").select(
            "series_a", "series_b", "corr"
        ),
        expected,
        tolerance=1e-6,
    )


def test_unknown_benchmark_raises(market):
    with pytest.raises(ValueError, match="benchmark"):
        Reports.ask(market, "A", benchmark="gold")


def test_comparison_job_writes_all_outputs_and_quarantines_invalid_requests(
    spark, awkward_dir, tmp_path
):
    reports.compare_funds(spark, awkward_dir, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {
        "details",
        "curves",
        "correlations",
        "rejected_requests",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_requests").select("benchmark_id"),
        [("IBOV",)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/curves"),
        reports.comparison_curves(spark, awkward_dir),
    )
