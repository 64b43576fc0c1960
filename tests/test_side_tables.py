"""Tests for the side outputs that jobs write in addition to the DataFrame they return."""

from fundmill.plans import files, reports, reports_sql
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def test_fund_performance_writes_return_curves_and_rate_comparison(
    spark, awkward_dir, tmp_path
):
    reports.fund_performance(spark, awkward_dir, str(tmp_path))
    curves_df = spark.read.parquet(f"{tmp_path}/accumulated_return")
    assert_matches_sql(curves_df, awkward_dir, reports_sql.ACCUMULATED_RETURN)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/versus_rate"),
        awkward_dir,
        reports_sql.FUND_VERSUS_RATE,
    )


def test_requested_performance_writes_return_curves(spark, awkward_dir, tmp_path):
    reports.requested_performance(spark, awkward_dir, str(tmp_path))
    curves_df = spark.read.parquet(f"{tmp_path}/accumulated_return")
    assert_same_rows(
        curves_df,
        run_sql(awkward_dir, reports_sql.REQUESTED_RETURNS).select(curves_df.columns),
    )


def test_price_scans_report_unreadable_pieces(spark, awkward_dir, tmp_path):
    for job, piece_ids in ((files.price_csv_scan, [5]), (files.price_zip_scan, [1, 2])):
        job(spark, awkward_dir, f"{tmp_path}/{job.__name__}")
        unreadable_df = spark.read.parquet(
            f"{tmp_path}/{job.__name__}/unreadable_pieces"
        )
        assert_same_rows(unreadable_df.select("piece_id"), zip(piece_ids))
