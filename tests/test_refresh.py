"""Tests for the warehouse refresh, checked against an in-memory reference loader that loads one file at a time."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundmill import refresh
from fundmill.plans import loading, reports_sql, streams_sql
from fundmill.sources.landing import FolderLanding, TableLanding
from fundmill.sources.warehouse import Warehouse
from tests.plain_loader import PlainWarehouse, group_prices_by_month
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    csv_bytes,
    day,
    html_page,
    parse_timestamp,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
    zip_bytes,
)


def assert_same_tables(warehouse: Warehouse, reference: PlainWarehouse) -> None:
    assert_same_rows(
        warehouse.register.read(),
        [(cnpj, *rest) for cnpj, rest in reference.register.items()],
    )
    assert_same_rows(warehouse.prices.read(), reference.prices())
    assert_same_rows(warehouse.rates.read().drop("d_factor"), reference.rates.items())
    assert_same_rows(warehouse.loaded_files(), reference.manifest.items())


def list_data_files(base_dir: Path, *tables: str) -> set[Path]:
    return {path for table in tables for path in (base_dir / table).rglob("*.parquet")}


def write_flat_tables(reference: PlainWarehouse, output_dir: Path) -> str:
    return write_tables(
        output_dir,
        quotas=[(row_id, *row[:3]) for row_id, row in enumerate(reference.prices())],
        fund_register=[(cnpj, *rest) for cnpj, rest in reference.register.items()],
        cdi_rates=reference.rates.items(),
        index_prices=read_rows(reference.data_dir, "index_prices"),
    )


def test_register_refresh_loads_latest_snapshot(spark, data_dir):
    expected = PlainWarehouse(data_dir).load_register().register
    assert_same_rows(
        loading.refresh_register(spark, data_dir),
        [(cnpj, *rest) for cnpj, rest in expected.items()],
    )


@pytest.mark.parametrize(
    ("published_at", "stays"), [("2020-01-02 01:01", True), ("2020-01-02 01:00", False)]
)
def test_register_is_unchanged_until_listed_snapshot_lands(
    spark, tmp_path, published_at, stays
):
    file_name = "inf_cadastral_fi_20200101.csv"
    existing_rows = [("a", "ALFA", None, None, 0.0, 0.0)]
    data_dir = write_tables(
        tmp_path,
        fund_register=existing_rows,
        listings=[
            (
                1,
                "register",
                parse_timestamp("2020-01-03 00:00"),
                html_page((file_name, "2020-01-02 01:00")),
            )
        ],
        register_files=[(1, file_name, parse_timestamp(published_at), b"")],
    )
    assert_same_rows(
        loading.refresh_register(spark, data_dir), existing_rows if stays else []
    )


def test_changed_files_replace_whole_months(spark, data_dir):
    assert_same_rows(
        loading.refresh_quotas(spark, data_dir),
        PlainWarehouse(data_dir).load_prices().prices(),
    )


def test_daily_refresh_summarizes_tables_and_is_idempotent(spark, data_dir, tmp_path):
    reference = PlainWarehouse(data_dir).load_all()
    groups = defaultdict(
        list,
        {
            ("register", "all"): [
                (cnpj, rest[-1]) for cnpj, rest in reference.register.items()
            ]
        },
    )
    groups["manifest", "all"] = [(None, None)] * len(reference.manifest)
    for cnpj, date, quota, _ in reference.prices():
        groups["quotas", f"{date:%Y-%m}"].append((cnpj, quota))
    for date, cdi in reference.rates.items():
        groups["rates", f"{date:%Y-%m}"].append((None, cdi))
    expected = []
    for key, rows in groups.items():
        values = [
            value for _, value in rows if value is not None and math.isfinite(value)
        ]
        expected.append(
            (
                *key,
                len(rows),
                len({cnpj for cnpj, _ in rows} - {None}) or None,
                sum(values) if values else None,
            )
        )

    assert_same_rows(loading.refresh_all(spark, data_dir, str(tmp_path)), expected)
    first_run_files = list_data_files(tmp_path, "prices", "rates", "manifest")
    assert_same_rows(loading.refresh_all(spark, data_dir, str(tmp_path)), expected)
    assert list_data_files(tmp_path, "prices", "rates", "manifest") == first_run_files


def test_initial_load_populates_all_tables(spark, data_dir, tmp_path):
    reference = PlainWarehouse(data_dir, empty=True).load_all()
    assert_same_rows(
        loading.first_load(spark, data_dir, str(tmp_path)), reference.prices()
    )
    assert_same_tables(Warehouse(spark, str(tmp_path)), reference)


def test_bad_input_is_quarantined(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    refresh.refresh_warehouse(TableLanding(spark, awkward_dir), warehouse)
    rejected_df = warehouse.rejected_lines.read()
    assert dict(rejected_df.groupBy("reason").count().collect()) == {
        "unreadable": 3,
        "no_id": 1,
        "bad_date": 3,
    }
    assert rejected_df.filter("reason = 'no_id'").first().line == ";;2019-12-03;3"
    assert dict(
        warehouse.rejected_rate_files.read().select("file_name", "reason").collect()
    ) == {
        "20200403.txt": "bad_rate",
        "20200406.txt": "bad_rate",
        "20200431.txt": "bad_name",
        "readme.txt": "bad_name",
    }


def test_restarted_refresh_matches_uninterrupted_run(spark, data_dir, tmp_path):
    reference = PlainWarehouse(data_dir).load_all()
    price_counts = Counter(row[3] for row in reference.prices())
    rate_counts = Counter(f"{date:%Y%m%d}" for date in reference.rates)
    expected = [
        (
            file_name,
            date,
            (
                rate_counts[file_name[:8]]
                if file_name.endswith(".txt")
                else price_counts[file_name]
            ),
        )
        for file_name, date in reference.manifest.items()
    ]
    assert_same_rows(loading.refresh_restart(spark, data_dir, str(tmp_path)), expected)
    assert_same_tables(Warehouse(spark, str(tmp_path)), reference)


def test_replay_logs_each_incremental_load(spark, data_dir, tmp_path):
    reference = PlainWarehouse(data_dir)
    for listing_time in sorted({row[2] for row in read_rows(data_dir, "listings")}):
        reference.as_of = listing_time
        reference.load_all()
    assert_same_rows(
        loading.refresh_replay(spark, data_dir, str(tmp_path)), reference.log
    )
    assert_same_tables(Warehouse(spark, str(tmp_path)), reference)


def test_report_uses_refreshed_tables(spark, data_dir, tmp_path):
    refreshed_dir = write_flat_tables(PlainWarehouse(data_dir).load_all(), tmp_path)
    assert_matches_sql(
        loading.refresh_and_report(spark, data_dir),
        refreshed_dir,
        reports_sql.COMPARE_ALL_FUNDS,
    )


def test_restated_monthly_returns_match_full_recomputation(spark, data_dir, tmp_path):
    refreshed_dir = write_flat_tables(
        PlainWarehouse(data_dir).load_prices(), tmp_path / "flat"
    )
    old, new = (
        {
            (cnpj, period): pct
            for cnpj, period, _, pct in collect_rows(
                run_sql(input_dir, streams_sql.MONTHLY_RETURNS)
            )
        }
        for input_dir in (data_dir, refreshed_dir)
    )
    expected = [
        (
            *key,
            "insert" if key not in old else "delete" if key not in new else "update",
            old.get(key),
            new.get(key),
        )
        for key in old | new
        if abs(old.get(key, math.inf) - new.get(key, math.inf)) > 0.0001
    ]
    assert_same_rows(
        loading.restatement_impact(spark, data_dir, f"{tmp_path}/kept"), expected
    )
    returns_df = spark.read.parquet(f"{tmp_path}/kept/monthly_returns")
    assert_same_rows(
        returns_df.select("cnpj", F.date_format("month", "yyyy-MM"), "return_pct"),
        [(*key, pct) for key, pct in new.items()],
    )


def test_backfill_inserts_new_fund_history_and_is_idempotent(spark, data_dir, tmp_path):
    reference = PlainWarehouse(data_dir)
    new_funds = set(PlainWarehouse(data_dir).load_register().register) - set(
        reference.register
    )
    history = {}
    for file_name, _, pieces in reference.landed_prices():
        for cnpj in new_funds:
            history |= {
                (cnpj, month): (file_name, prices)
                for month, prices in group_prices_by_month(pieces, {cnpj}).items()
            }
    expected = [
        (*key, quota, file_name)
        for (_, month), (file_name, prices) in history.items()
        for key, quota in prices.items()
        if key not in reference.months[month]
    ]
    assert expected
    assert_same_rows(
        loading.backfill_new_funds(spark, data_dir, str(tmp_path)), expected
    )
    assert_same_rows(loading.backfill_new_funds(spark, data_dir, str(tmp_path)), [])
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).prices.read(), reference.prices() + expected
    )


def test_refresh_from_local_mirror_loads_and_restates_prices(spark, tmp_path):
    def publish_file(path: str, content: bytes, modified_at: str) -> None:
        file = tmp_path / "mirror" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (parse_timestamp(modified_at).timestamp(),) * 2)

    def make_price_csv(*lines: str) -> bytes:
        return csv_bytes("CNPJ_FUNDO;DT_COMPTC;VL_QUOTA", *lines)

    register_csv = csv_bytes(
        "CNPJ_FUNDO;DENOM_SOCIAL;SIT;CONDOM;VL_PATRIM_LIQ;TAXA_PERFM;TAXA_ADM;CLASSE;RENTAB_FUNDO",
        "a;ALFA AÇÕES;EM FUNCIONAMENTO NORMAL;Aberto;1",
    )
    publish_file(
        "register/inf_cadastral_fi_20200101.csv", register_csv, "2020-02-03 12:00"
    )
    publish_file(
        "daily/HIST/inf_diario_fi_2019.zip",
        zip_bytes({"m.csv": make_price_csv("a;2019-12-30;1")}),
        "2020-02-03 12:00",
    )
    publish_file(
        "daily/inf_diario_fi_202001.csv",
        make_price_csv("a;2020-01-02;2", "a;2020-01-03;3"),
        "2020-02-03 12:00",
    )
    publish_file(
        "daily/inf_diario_fi_202001.csv.bak",
        make_price_csv("a;2020-01-02;99"),
        "2020-02-09 12:00",
    )
    landing = FolderLanding(spark, f"{tmp_path}/mirror")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    refresh.refresh_warehouse(landing, warehouse)
    assert warehouse.register.read().first().denom_social == "ALFA AÇÕES"
    december_files = list_data_files(tmp_path, "warehouse/prices/ym=201912")

    publish_file(
        "daily/inf_diario_fi_202001.csv",
        make_price_csv("a;2020-01-02;2.5"),
        "2020-02-04 12:00",
    )
    publish_file("rates/20200102.txt", b"000000440\r\n", "2020-02-04 12:00")
    refresh.refresh_warehouse(landing, warehouse)
    assert_same_rows(
        warehouse.prices.read().select("ref_date", "quota"),
        [(day("2019-12-30"), 1.0), (day("2020-01-02"), 2.5)],
    )
    assert_same_rows(warehouse.rates.read(), [(day("2020-01-02"), 4.4, 1.0001708856)])
    assert list_data_files(tmp_path, "warehouse/prices/ym=201912") == december_files
