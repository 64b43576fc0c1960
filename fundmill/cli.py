"""Refresh a fund warehouse, look funds up, report on them, or run any job."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fundmill.functions.finance import BENCHMARK_IDS, RATE_ID
from fundmill.jobs import discover_jobs, writes_tables
from fundmill.maintenance import summarize
from fundmill.market import Market
from fundmill.operators.search import find_funds
from fundmill.preview import preview_refresh
from fundmill.refresh import refresh_index, refresh_warehouse
from fundmill.reports import Reports
from fundmill.scratch import write_results, scratch_scope
from fundmill.session import build_session
from fundmill.sources.landing import open_landing
from fundmill.sources.warehouse import Warehouse

Results = dict[str, DataFrame]


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Results:
    warehouse = Warehouse(spark, args.warehouse)
    landing = open_landing(spark, args.landing)
    if args.dry_run:
        return {"preview": preview_refresh(landing, warehouse)}
    refresh_warehouse(landing, warehouse, run_at=datetime.now())
    if args.index:
        refresh_index(spark.read.parquet(args.index), warehouse)
    return {"summary": summarize(warehouse)}


def _search_funds(spark: SparkSession, args: argparse.Namespace) -> Results:
    return {
        "matches": find_funds(
            Market(spark, args.data, args.warehouse).register, *args.texts
        )
    }


def _ask(spark: SparkSession, args: argparse.Namespace, **options) -> Reports:
    return Reports.ask(
        Market(spark, args.data, args.warehouse),
        args.ids,
        args.start,
        args.end,
        **options,
    )


def _report_returns(spark: SparkSession, args: argparse.Namespace) -> Results:
    return {"returns": _ask(spark, args).returns()}


def _report_performance(spark: SparkSession, args: argparse.Namespace) -> Results:
    reports = _ask(spark, args, benchmark=args.benchmark)
    return {
        "performance_table": reports.performance_table(),
        "accumulated_return": reports.returns().drop("log_return", "nav"),
        "versus_benchmark": reports.versus_benchmark(),
    }


def _compare_funds(spark: SparkSession, args: argparse.Namespace) -> Results:
    reports = _ask(
        spark, args, benchmark=args.benchmark, best_start_date=args.best_start_date
    )
    return {
        "details": reports.details(),
        "correlations": reports.correlations(),
        "curves": reports.curves(),
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> Results:
    job = discover_jobs()[args.job]
    if args.tables and not writes_tables(job):
        raise SystemExit(
            f"{args.job} keeps no tables of its own; use --output to store its result."
        )
    return {
        args.job: (
            job(spark, args.data, args.tables) if args.tables else job(spark, args.data)
        )
    }


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write the results as Parquet under this folder instead of printing them",
    )
    output_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of each result to print"
    )

    market_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    market_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    market_parser.add_argument(
        "--warehouse", help="take prices, register and rates from this warehouse"
    )

    window_parser = argparse.ArgumentParser(add_help=False, parents=[market_parser])
    window_parser.add_argument("ids", nargs="+", help="fund ids, 'cdi' or 'ibov'")
    window_parser.add_argument("--start", help="the first day, as 2019-12-31")
    window_parser.add_argument("--end", help="the last day")

    benchmark_parser = argparse.ArgumentParser(add_help=False, parents=[window_parser])
    benchmark_parser.add_argument("--benchmark", choices=BENCHMARK_IDS, default=RATE_ID)

    parser = argparse.ArgumentParser(prog="fundmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, parent: argparse.ArgumentParser, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[parent], help=summary)
        subparser.set_defaults(action=action)
        return subparser

    refresh_parser = add_command(
        "refresh",
        _refresh,
        output_parser,
        "load new and restated files into a warehouse",
    )
    refresh_parser.add_argument(
        "--landing",
        required=True,
        help="the landed tables, or a mirror of the publishers' folders",
    )
    refresh_parser.add_argument(
        "--warehouse",
        required=True,
        help="the warehouse folder; it is created if it is missing",
    )
    refresh_parser.add_argument(
        "--index", help="also store the equity index from this Parquet table"
    )
    refresh_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="only report what would be loaded and changed",
    )
    add_command(
        "search", _search_funds, market_parser, "find fund ids by approximate name"
    ).add_argument("texts", nargs="+")
    add_command(
        "returns",
        _report_returns,
        window_parser,
        "daily returns and the growth of one unit",
    )
    add_command(
        "performance",
        _report_performance,
        benchmark_parser,
        "returns by month and year, and the view against a benchmark",
    )
    compare_parser = add_command(
        "compare",
        _compare_funds,
        benchmark_parser,
        "risk, return and correlation of several funds",
    )
    compare_parser.add_argument(
        "--best-start-date",
        action="store_true",
        help="use only the dates that all series have",
    )
    run_parser = add_command("run", _run_job, output_parser, "run one of the jobs")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--data", required=True, help="the folder of input tables, or a warehouse"
    )
    run_parser.add_argument(
        "--tables", help="where a job that keeps tables of its own does so between runs"
    )
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:24} {job.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel("ERROR")
    with scratch_scope(spark):
        results = args.action(spark, args)
        if args.output:
            write_results(args.output, **results)
        else:
            for name, result in results.items():
                print(name)
                result.orderBy(*result.columns).show(args.rows, truncate=False)
