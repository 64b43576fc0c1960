"""Hand-computed boundary cases for each job. These tests treat every day from 2019-01-01 as a business day."""

import math
from datetime import timedelta

import pytest

from fundmill.plans import fact_sheets, files, peers, portfolios, quality, reports
from tests.support import (
    assert_same_rows,
    day,
    html_page,
    parse_timestamp,
    write_tables,
)

# Annualized rate, in percent, equivalent to exactly 1% compounded daily.
ANNUALIZED_ONE_PERCENT_DAILY = 100 * (1.01**252 - 1)


def date_at_offset(offset: int):
    return day("2019-01-01") + timedelta(offset)


def fund(
    cnpj: str,
    classe: str | None = "X",
    benchmark: str | None = None,
    bonus: float = 0,
    fee: float = 0,
) -> tuple:
    return cnpj, cnpj, classe, benchmark, float(bonus), float(fee)


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes each fund's prices as a list starting at day 0 or a dict keyed by day offset."""

    def run_job(
        job, prices: dict | None = None, n_days: int = 0, rate: float = 0.0, **tables
    ):
        series_by_fund = {
            cnpj: series if isinstance(series, dict) else dict(enumerate(series))
            for cnpj, series in (prices or {}).items()
        }
        rows = [
            (cnpj, date_at_offset(offset), quota)
            for cnpj, series in series_by_fund.items()
            for offset, quota in series.items()
        ]
        default_tables = {
            "quotas": [(row_id, *row) for row_id, row in enumerate(rows)],
            "cdi_rates": [(date_at_offset(offset), rate) for offset in range(n_days)],
        }
        return job(spark, write_tables(tmp_path, **default_tables | tables))

    return run_job


def test_catalog_numbers_only_valid_entries_in_first_html_table(run):
    name = "inf_diario_fi_2019.zip"
    timestamp = "2020-01-02 03:04"
    page = html_page(
        (name, "2020-02-30 03:04"), ("other.zip", timestamp), (name, timestamp)
    ) + html_page((name, timestamp))
    pages = [("daily/HIST", page), ("rates", "a.TXT b.txt"), ("rates", "")]
    listings = [
        (listing_id, folder, parse_timestamp(timestamp), body)
        for listing_id, (folder, body) in enumerate(pages, 1)
    ]
    assert_same_rows(
        run(files.listing_catalog, listings=listings),
        [
            (
                1,
                1,
                "daily/HIST",
                name,
                parse_timestamp(timestamp),
                "zip",
                f"daily/HIST/{name}",
                True,
            ),
            (2, 1, "rates", "b.txt", None, "txt", "rates/b.txt", False),
        ],
    )


def test_file_is_restated_only_if_published_after_manifest_date(run):
    current_file, restated_file, new_file = (
        f"inf_diario_fi_20190{month}.csv" for month in (1, 2, 3)
    )
    page = html_page(
        (current_file, "2019-05-01 23:59"),
        (restated_file, "2019-05-02 00:00"),
        (new_file, "2019-05-01 00:00"),
    )
    pending = run(
        files.pending_files,
        listings=[(1, "daily", parse_timestamp("2019-05-03"), page)],
        loaded_files=[
            (current_file, day("2019-05-01")),
            (restated_file, day("2019-05-01")),
        ],
        price_files=[
            (1, restated_file, parse_timestamp("2019-05-02 00:00"), b""),
            (2, new_file, parse_timestamp("2019-05-01 00:01"), b""),
        ],
    )
    expected = [
        (current_file, "current", 0),
        (restated_file, "restated", 1),
        (new_file, "new", 0),
    ]
    assert_same_rows(pending.select("file_name", "status", "n_pieces"), expected)


def test_zero_annual_return_is_classified_as_gain(run):
    assert_same_rows(
        run(reports.gain_or_loss, {"a": {0: 3.0, 30: 0.3, 31: 3.0}}),
        [
            ("a", "2019-01", 2, -90.0, "loss"),
            ("a", "2019-02", 1, 900.0, "gain"),
            ("a", "2019", 3, 0.0, "gain"),
        ],
    )


def test_late_inception_fund_is_annualized_over_full_benchmark_period(run):
    result = run(
        reports.compare_all_funds,
        {"a": {502: 1.0, 503: 1.21, 504: 9.0}},
        504,
        fund_register=[fund("a")],
    )
    volatility = 100 * math.log(1.21) * math.sqrt(126)
    expected = [
        ("cdi", "a", 2, volatility, 10 / volatility, 10.0, 21.0),
        ("cdi", "cdi", 504, 0.0, None, 0.0, 0.0),
    ]
    assert_same_rows(result.filter("benchmark_id = 'cdi'"), expected)


def test_basket_weights_only_funds_with_returns_in_month(run):
    request = (
        1,
        parse_timestamp("2020-01-01"),
        ["a", "b", "a"],
        None,
        None,
        None,
        None,
    )
    prices = {"a": {0: 1.0, 1: 1.3, 31: 0.65}, "b": [1.0, 1.1]}
    result = run(portfolios.basket_returns, prices, report_requests=[request])
    assert_same_rows(
        result, [(1, "2019-01", 2, 20.0, 1.2), (1, "2019-02", 1, -50.0, 0.6)]
    )


RESENT_ROWS = [
    (3, "a", date_at_offset(1), None),
    (2, "a", date_at_offset(1), 2.0),
    (1, "a", date_at_offset(1), 2.0),
    (4, "a", None, 5.0),
    (5, "a", date_at_offset(0), 1.0),
]


def test_compaction_keeps_latest_value_even_if_null_and_quarantines_undated_rows(
    spark, run, tmp_path
):
    compacted = run(
        lambda *args: quality.compact_quotas(*args, f"{tmp_path}/kept"),
        quotas=RESENT_ROWS,
    )
    assert_same_rows(
        compacted,
        [
            ("a", date_at_offset(0), 201901, 1.0, 1, 1),
            ("a", date_at_offset(1), 201901, None, 3, 1),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kept/undated"), [(4, "a", None, 5.0)]
    )


def test_coverage_counts_all_rows_and_missing_price_days(run):
    assert_same_rows(
        run(
            quality.fund_coverage,
            n_days=9,
            quotas=[*RESENT_ROWS, (6, "a", date_at_offset(3), 1.0)],
            fund_register=[fund("b")],
        ),
        [
            ("a", False, 6, 1, 2, 1, 2, date_at_offset(0), date_at_offset(3), 2),
            ("b", True, 0, 0, 0, 0, 0, None, None, 0),
        ],
    )


def test_gap_requires_business_day_strictly_between_prices(run):
    gaps = run(
        quality.price_gaps, {"a": {0: 1.0, 1: 2.0, 2: 0.0, 4: 3.0, 9: 4.0}}, n_days=5
    )
    assert_same_rows(gaps, [("a", date_at_offset(1), date_at_offset(4), 2, 50.0)])


def test_stale_run_requires_five_equal_prices(run):
    stale_runs = run(
        quality.stale_price_runs, {"a": [1.0] * 4 + [2.0, 2.0, None, 2.0, 2.0, 2.0]}
    )
    assert_same_rows(
        stale_runs, [("a", date_at_offset(4), date_at_offset(9), 5, 2.0, True)]
    )


PRICES_WITH_JUMPS = {"a": [2.0, 3.0, 30.0, 3.3, -1.0, 66.0, 67.0, 670.0]}


def test_increase_of_exactly_50_percent_is_not_a_jump(run):
    expected = [
        (date_at_offset(2), "spike"),
        (date_at_offset(3), "rebound"),
        (date_at_offset(5), "shift"),
        (date_at_offset(7), "unconfirmed"),
    ]
    assert_same_rows(
        run(quality.price_jumps, PRICES_WITH_JUMPS).select("ref_date", "kind"), expected
    )


def test_repair_quarantines_spikes_and_back_adjusts_level_shifts(spark, run, tmp_path):
    repaired = run(
        lambda *args: quality.repaired_prices(*args, f"{tmp_path}/kept"),
        PRICES_WITH_JUMPS,
    )
    adjusted = {0: 40.0, 1: 60.0, 3: 66.0, 5: 66.0, 6: 67.0, 7: 670.0}
    expected = [(date_at_offset(offset), value) for offset, value in adjusted.items()]
    assert_same_rows(repaired.select("ref_date", "adjusted_quota"), expected)
    quarantined = spark.read.parquet(f"{tmp_path}/kept/quarantine/prices")
    assert_same_rows(
        quarantined,
        [
            ("a", date_at_offset(2), 30.0, "spike"),
            ("a", date_at_offset(4), -1.0, "invalid"),
        ],
    )


def test_one_month_lookback_from_march_31_starts_at_end_of_february(run):
    result = run(
        fact_sheets.trailing_returns,
        {"a": {58: 2.0, 59: 9.0, 89: 2.0804}},
        61,
        ANNUALIZED_ONE_PERCENT_DAILY,
    )
    assert_same_rows(
        result, [("a", 1, day("2019-02-28"), day("2019-03-31"), 4.02, 2.01, 200.0)]
    )


def test_month_without_price_is_forward_filled(run):
    result = run(fact_sheets.month_end_prices, {"a": {30: 1.0, 59: 2.0}}).select(
        "month_end", "quota", "age_days"
    )
    assert_same_rows(
        result,
        [
            (date_at_offset(30), 1.0, 0),
            (date_at_offset(58), 1.0, 28),
            (date_at_offset(89), 2.0, 30),
        ],
    )


def test_return_leaves_rolling_window_after_252_days(run):
    result = run(fact_sheets.rolling_risk, {"a": [1.0] + [2.0] * 253}, 254)
    in_window_rows = [
        (date_at_offset(offset), 100.0, 100 * math.log(2)) for offset in (251, 252)
    ]
    assert_same_rows(
        result.select("ref_date", "return_pct", "volatility_pct"),
        [*in_window_rows, (date_at_offset(253), 0.0, 0.0)],
    )


def test_drawdown_ends_on_recovery_to_peak_and_depth_ties_go_to_earliest(run):
    assert_same_rows(
        run(fact_sheets.drawdown_episodes, {"a": [4.0, 4.0, 2.0, 2.0, 4.0, 2.0]}),
        [
            (
                "a",
                date_at_offset(1),
                date_at_offset(2),
                date_at_offset(4),
                2,
                50.0,
                True,
            ),
            ("a", date_at_offset(4), date_at_offset(5), None, 1, 50.0, False),
        ],
    )


def test_tail_risk_includes_second_worst_day_at_21_returns(run):
    prices = {str(n): [10.0, 5.0] + [4.5] * (n - 2) for n in (19, 20, 21)}
    result = run(fact_sheets.tail_risk, prices).select(
        "cnpj", "var_pct", "shortfall_pct", "worst_pct"
    )
    assert_same_rows(result, [("20", 50.0, 50.0, 50.0), ("21", 10.0, 30.0, 50.0)])


def test_regression_requires_60_days_and_gives_beta_two_for_squared_index(run):
    closes = [1.0 + offset % 7 for offset in range(60)]
    prices = {"a": [close**2 for close in closes], "b": closes[:59]}
    result = run(
        fact_sheets.index_regression,
        prices,
        index_prices=[(date_at_offset(n), close) for n, close in enumerate(closes)],
    )
    assert_same_rows(result.drop("tracking_error_pct"), [("a", 60, 2.0, 0.0, 1.0)])


def test_matching_stated_benchmark_is_not_outperformance(run):
    result = run(
        fact_sheets.stated_benchmark_excess,
        {"a": [1.0, 2.0], "b": [1.0, 2.0]},
        n_days=2,
        fund_register=[fund("a", benchmark="o Ibovespa"), fund("b")],
        index_prices=[(date_at_offset(0), 5.0), (date_at_offset(1), 10.0)],
    )
    expected = [
        ("a", 2019, "ibov", 100.0, 100.0, 0.0, 1, 0),
        ("b", 2019, "cdi", 100.0, 0.0, 100.0, 1, 1),
    ]
    assert_same_rows(result, expected)


def test_return_equal_to_cdi_rate_is_not_above_benchmark(run):
    assert_same_rows(
        run(fact_sheets.benchmark_spells, {"a": [1.0, 1.1, 1.3, 1.0, 0.8]}, 5).drop(
            "cnpj"
        ),
        [
            (date_at_offset(0), date_at_offset(0), False, 1, 0.0),
            (date_at_offset(1), date_at_offset(2), True, 2, 30.0),
            (date_at_offset(3), date_at_offset(4), False, 2, 20.0),
        ],
    )


def test_aligning_to_benchmark_calendar_drops_off_calendar_returns(run):
    index_prices = [(date_at_offset(0), 1.0), (date_at_offset(2), None)]
    result = run(
        fact_sheets.off_calendar_returns,
        {"a": [1.0, 2.0, 3.0]},
        3,
        index_prices=index_prices,
    )
    assert_same_rows(result, [("a", "ibov", 1, 200.0, 50.0)])


def test_ranking_requires_90_percent_coverage_and_breaks_ties_by_cnpj(run):
    rising_prices = [1.0] + [1.01] * 8
    prices = {
        "b": rising_prices,
        "a": rising_prices,
        "short": rising_prices[:8],
        "flat": [1.0] * 10,
    }
    rankings = run(
        peers.class_league_table, prices, 10, fund_register=map(fund, prices)
    )
    assert_same_rows(
        rankings.select("rank", "cnpj", "n_peers"), [(1, "a", 2), (2, "b", 2)]
    )


def test_class_index_interpolates_median_of_two_funds(run):
    prices = {"a": [1.0, 1.0, 1.0], "b": [1.0, 4.0], "none": [1.0, 9.0]}
    index = run(
        peers.class_index,
        prices,
        3,
        fund_register=[fund("a"), fund("b"), fund("none", None)],
    )
    levels = index.select("ref_date", "n_funds", "level")
    assert_same_rows(
        levels,
        [
            (date_at_offset(0), 2, 100.0),
            (date_at_offset(1), 2, 200.0),
            (date_at_offset(2), 1, 200.0),
        ],
    )


def test_rollup_subtotals_count_distinct_funds_and_fund_years(run):
    rollup = run(
        peers.class_year_rollup,
        {"a": {0: 1.0, 364: 2.0, 365: 1.0}},
        fund_register=[fund("a", None)],
    )
    grains = [("class", "unclassified"), ("all", "all")]
    totals = [(*grain, "all", 1, 2, 1, 25.0, -50.0, 100.0) for grain in grains]
    assert_same_rows(rollup.filter("period = 'all'"), totals)


def test_fund_with_99_returns_is_excluded_from_quartiles(run):
    prices = {
        "a": {265: 1.0} | dict.fromkeys(range(266, 464), 2.0),
        "b": dict.fromkeys(range(265, 465), 1.0),
    }
    transitions = run(
        peers.quartile_transitions, prices, fund_register=map(fund, prices)
    )
    assert_same_rows(
        transitions, [("X", 2019, 1, 0, 1, 1.0), ("X", 2019, 3, 1, 1, 1.0)]
    )


def test_fee_band_upper_bound_is_inclusive(run):
    register = [
        *(fund(str(fee), fee=fee) for fee in (0, 0.5, 1.5, 1.51)),
        fund("young", bonus=20),
    ]
    prices = {cnpj: [1.0] * (251 if cnpj == "young" else 252) for cnpj, *_ in register}
    bands = run(peers.fee_bands, prices, fund_register=register)
    assert_same_rows(
        bands.select("fee_band", "mean_fee"),
        [("none", 0.0), ("low", 0.5), ("mid", 1.5), ("high", 1.51)],
    )


def test_survivorship_bias_is_survivor_return_minus_overall_return(run):
    assert_same_rows(
        run(
            peers.survivorship_bias,
            {"a": {0: 1.0, 1: 1.1, 31: 1.1}, "gone": [1.0, 0.5]},
            fund_register=[fund("a")],
        ),
        [
            ("2019-01", 1, 1, -20.0, 10.0, -50.0, 30.0),
            ("2019-02", 1, 0, 0.0, 0.0, None, 0.0),
        ],
    )


def test_momentum_requires_full_six_month_lookback_and_excludes_current_month(run):
    def build_monthly_prices(*quotas: float | None) -> dict:
        return {31 * month: quota for month, quota in enumerate(quotas) if quota}

    prices = {
        "won": build_monthly_prices(1.0, 2.0, 2.0, 2.0, 2.0, 2.0),
        "lost": build_monthly_prices(2.0, 1.0, 1.0, 1.0, 1.0, 1.0, 9.0),
        "gap": build_monthly_prices(1.0, 5.0, None, 5.0, 5.0, 5.0, 5.0),
    }
    assert_same_rows(
        run(peers.momentum_quintiles, prices),
        [("2019-07", 1, 1, 0.0), ("2019-07", 3, 1, 800.0)],
    )
