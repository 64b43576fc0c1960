"""Tests that each feed produces the same table regardless of micro-batch boundaries or a crash at any write."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fundmill.sources.pieces import PRICE_FIELDS, REGISTER_FIELDS
from fundmill.sources.stored_table import StoredTable
from fundmill.sources.tables import stream_table
from fundmill.streaming.alerts import DrawdownAlertFeed
from tests.plain_loader import (
    find_failed_rule,
    group_prices_by_month,
    publications,
    get_line_values,
)
from tests.support import (
    assert_same_rows,
    csv_bytes,
    day,
    parse_timestamp,
    read_rows,
    run_sql,
    write_table,
)


def expected_latest_prices(data_dir: str) -> list[tuple]:
    registered_funds, latest_by_month = {
        row[0] for row in read_rows(data_dir, "fund_register")
    }, {}
    for publication, pieces in sorted(
        publications(data_dir, "price_files").items(), key=lambda item: item[0][::-1]
    ):
        latest_by_month |= {
            month: (publication, prices)
            for month, prices in group_prices_by_month(pieces, registered_funds).items()
        }
    return [
        (*key, quota, *publication)
        for publication, prices in latest_by_month.values()
        for key, quota in prices.items()
    ]


def expected_latest_statuses(data_dir: str) -> list[tuple]:
    first_seen, latest_statuses = {}, {}
    for (file_name, _), pieces in publications(data_dir, "register_files").items():
        for values in get_line_values(pieces):
            latest_statuses[values[0]] = (
                first_seen.setdefault(values[0], file_name),
                file_name,
                values[1],
                values[4],
                not find_failed_rule(values),
            )
    return [(cnpj, *status) for cnpj, status in latest_statuses.items() if cnpj]


def make_sql_oracle(query: str) -> Callable:
    return lambda data_dir: run_sql(data_dir, query)


def land_file(data_dir: Path, table: str, file_index: int, rows: list[tuple]) -> None:
    """Add a file to a table atomically (write it hidden, then rename), as Spark's file source requires."""
    temp_path = data_dir / f"{table}.parquet" / f".part-{file_index}"
    write_table(temp_path, table, rows)
    os.utime(temp_path, (1_600_000_000 + file_index,) * 2)
    temp_path.rename(temp_path.with_name(f"part-{file_index}.parquet"))


def crash_after_writes(monkeypatch, n_writes: int) -> None:
    """Simulate a process crash by raising after each completed table overwrite, from write `n_writes` onward."""
    original_overwrite = StoredTable.overwrite
    completed_writes = []

    def overwrite_and_raise(table, df):
        original_overwrite(table, df)
        completed_writes.append(table)
        if len(completed_writes) >= n_writes:
            raise RuntimeError("a crash that is made up for the test")

    monkeypatch.setattr(StoredTable, "overwrite", overwrite_and_raise)


def test_drawdown_alert_fires_once_per_peak_across_batches(spark, tmp_path):
    batches = [
        [(1, 100), (2, 95)],
        [(3, 89), (4, 100)],
        [(5, 80), (2, 500)],
        [(6, 101), (7, 90)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            (2 * batch_id + offset, "a", day(f"2020-01-0{date}"), quota)
            for offset, (date, quota) in enumerate(batch)
        ]
        land_file(tmp_path, "quotas", batch_id, rows)
    alerts_df = DrawdownAlertFeed(spark, f"{tmp_path}/kept").catch_up(
        stream_table(spark, str(tmp_path), "quotas", 1)
    )
    assert_same_rows(
        alerts_df.select("ref_date", "peak_date"),
        [
            (day("2020-01-03"), day("2020-01-01")),
            (day("2020-01-07"), day("2020-01-06")),
        ],
    )


def make_input_rows(
    table: str, funds: list[str], date: str, start_id: int
) -> list[tuple]:
    """Build input rows containing one price or one register record per fund."""
    if table == "quotas":
        return [
            (start_id + offset, cnpj, day(date), 1.0 + start_id)
            for offset, cnpj in enumerate(funds)
        ]
    header = ";".join(field.header for field in (*PRICE_FIELDS, *REGISTER_FIELDS[1:]))
    return [
        (
            start_id,
            "file.csv",
            parse_timestamp("2020-02-01"),
            csv_bytes(header, *(f"{cnpj};{date};1" for cnpj in funds)),
        )
    ]
