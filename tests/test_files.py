"""Tests for file ingestion and auditing, checked against a line-by-line standard library reference loader."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from fundmill.plans import files, stages
from fundmill.sources import pieces
from fundmill.sources.landing import PRICE_FILES, FolderLanding
from fundmill.sources.tables import SCHEMAS, create_local_dataframe
from tests.plain_loader import (
    find_failed_rule,
    flatten_lines,
    publications,
    build_register,
    get_line_values,
)
from tests.support import (
    assert_same_rows,
    csv_bytes,
    day,
    parse_timestamp,
    read_rows,
    settings,
    write_tables,
    zip_bytes,
)

HEADER = "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA"


def make_price_files_df(spark, file_name: str, *contents: bytes):
    rows = [
        (piece_id, file_name, parse_timestamp("2020-01-01 00:00"), content)
        for piece_id, content in enumerate(contents)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["price_files"])


def read_all_lines(data_dir: str, table: str):
    return [
        (*key, line)
        for key, parts in publications(data_dir, table).items()
        for line in flatten_lines(parts)
    ]


def test_csv_scan_parses_each_line_with_its_own_header(spark, data_dir):
    expected = [
        (line.piece_id, line.line_no, file_name, *line.values)
        for file_name, _, line in read_all_lines(data_dir, "price_files")
        if not file_name.endswith(".zip")
    ]
    assert_same_rows(files.price_csv_scan(spark, data_dir), expected)


def test_zip_scan_reads_every_member_in_stored_order(spark, data_dir):
    expected = [
        (
            line.piece_id,
            line.member_pos,
            line.line_no,
            file_name,
            line.member_name,
            *line.values,
        )
        for file_name, _, line in read_all_lines(data_dir, "price_files")
        if file_name.endswith(".zip")
    ]
    assert_same_rows(files.price_zip_scan(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [1, 50, 10_000])
def test_line_numbers_are_independent_of_block_size(spark, block_bytes):
    lines = [text for i in range(1, 31) for text in (f"a;2020-01-{i:02d};{i}", "")]
    archive = zip_bytes(
        {"folder/": b"", "m.csv": csv_bytes(HEADER, *lines, line_end="\r\n")}
    )
    scan_df = pieces.scan_archive_pieces(
        make_price_files_df(spark, "x.zip", archive),
        pieces.PRICE_FIELDS,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        scan_df.select("line_no", "quota"), [(i, float(i)) for i in range(1, 31)]
    )


def test_corrupt_later_member_marks_entire_archive_unreadable(spark):
    member = csv_bytes(HEADER, *(f"a;2020-01-02;{i}" for i in range(200)))
    valid_zip = zip_bytes({"a.csv": member, "b.csv": member})
    # Simulate corruption by flipping one byte in the middle of the second member.
    corrupt_zip = bytearray(valid_zip)
    corrupt_zip[valid_zip.index(b"b.csv") + 100] ^= 0xFF
    scan_df = pieces.scan_pieces(
        make_price_files_df(spark, "x.zip", bytes(corrupt_zip), valid_zip),
        pieces.PRICE_FIELDS,
    )
    assert_same_rows(pieces.get_unreadable_pieces(scan_df).select("piece_id"), [(0,)])
    assert_same_rows(
        pieces.get_readable_lines(scan_df).groupBy("piece_id").count(), [(1, 400)]
    )


def test_edge_case_fields_are_parsed_without_truncation(spark):
    long_id = 'x;"' * 50_000
    escaped_id = long_id.replace('"', '""')
    content = csv_bytes(
        HEADER,
        f'"{escaped_id}";"2020-01-02";"1.5"',
        "a\x85b;2020-01-02\x85; 1",
        '5" disk;2020-1-2;1.',
        ";;",
    )
    scan_df = pieces.scan_pieces(
        make_price_files_df(spark, "x.csv", content + b"last;0000-01-01;-0.5"),
        pieces.PRICE_FIELDS,
    )
    assert_same_rows(
        scan_df.select("line_no", "cnpj", "ref_date", "quota"),
        [
            (1, long_id, day("2020-01-02"), 1.5),
            (2, "a\x85b", None, None),
            (3, '5" disk', None, None),
            (4, None, None, None),
            (5, "last", None, -0.5),
        ],
    )


def test_large_csv_preserves_line_order_across_splits(spark, tmp_path):
    (tmp_path / "daily").mkdir()
    lines = [f"{i};2020-01-02;ação" for i in range(3000)]
    contents = {
        "202001": csv_bytes("vl_quota;dt_comptc;cnpj_fundo", "", *lines),
        "202002": csv_bytes("<html>", "x"),
    }
    for month, content in contents.items():
        (tmp_path / f"daily/inf_diario_fi_{month}.csv").write_bytes(content)
    landing = FolderLanding(spark, str(tmp_path))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        scan_df = landing.scan(
            PRICE_FILES, landing.catalog().select("file_name", "url_date").collect()
        )
        parsed_lines = (
            pieces.get_readable_lines(scan_df)
            .orderBy(*pieces.FILE_ORDER_COLUMNS)
            .collect()
        )
    assert len({line.piece_id for line in parsed_lines}) > 10
    assert [(line.cnpj, line.quota) for line in parsed_lines] == [
        ("ação", i) for i in range(3000)
    ]
    assert_same_rows(
        pieces.get_unreadable_pieces(scan_df).select("file_name"),
        [("inf_diario_fi_202002.csv",)],
    )


def test_validation_accounts_for_every_line(spark, data_dir, tmp_path):
    registered_cnpjs = {row[0] for row in read_rows(data_dir, "fund_register")}
    expected = []
    for publication, parts in publications(data_dir, "price_files").items():
        counts, latest_quotas = Counter(), {}
        for cnpj, date, quota in get_line_values(parts):
            if not (cnpj and date and cnpj in registered_cnpjs):
                counts[
                    "no_id" if not cnpj else "bad_date" if not date else "unregistered"
                ] += 1
                continue
            counts["superseded"] += (cnpj, date) in latest_quotas
            latest_quotas[cnpj, date] = quota
        rejected_counts = [
            counts[reason]
            for reason in ("no_id", "bad_date", "unregistered", "superseded")
        ]
        n_invalid_quotas = sum(
            quota is None or quota <= 0 for quota in latest_quotas.values()
        )
        expected.append(
            (
                *publication,
                len(parts),
                parts.count(None),
                len(flatten_lines(parts)),
                *rejected_counts,
                len(latest_quotas),
                n_invalid_quotas,
            )
        )

    assert_same_rows(
        files.price_file_validation(spark, data_dir, str(tmp_path)), expected
    )
    assert spark.read.parquet(f"{tmp_path}/rejected_lines").count() == sum(
        sum(row[5:9]) for row in expected
    )
    assert spark.read.parquet(f"{tmp_path}/unreadable_pieces").count() == sum(
        row[3] for row in expected
    )


def test_restatement_diff_compares_consecutive_publications(spark, data_dir):
    versions = [
        (
            *key,
            {
                (cnpj, date): quota
                for cnpj, date, quota in get_line_values(parts)
                if cnpj and date
            },
        )
        for key, parts in publications(data_dir, "price_files").items()
    ]
    expected = [
        (
            file_name,
            published_at,
            *key,
            "added" if key not in old else "removed" if key not in new else "changed",
            old.get(key),
            new.get(key),
        )
        for (old_file_name, _, old), (file_name, published_at, new) in pairwise(
            versions
        )
        for key in old | new
        if file_name == old_file_name
        and old.get(key, "absent") != new.get(key, "absent")
    ]
    assert_same_rows(files.restatement_diff(spark, data_dir), expected)


def test_register_lines_are_filtered_before_deduplication(spark, data_dir):
    lines = [
        (
            line.piece_id,
            file_name,
            published_at,
            line.member_pos,
            line.line_no,
            *line.values,
        )
        for file_name, published_at, line in read_all_lines(data_dir, "register_files")
    ]
    assert_same_rows(files.register_lines(spark, data_dir), lines)
    assert_same_rows(
        stages.eligible_funds(spark, data_dir),
        [line for line in lines if not find_failed_rule(line[5:])],
    )
    assert_same_rows(
        stages.snapshot_registers(spark, data_dir),
        [
            (*publication, cnpj, *attributes)
            for publication, parts in publications(data_dir, "register_files").items()
            for cnpj, attributes in build_register(parts).items()
        ],
    )


def test_funnel_groups_lines_by_first_failed_rule(spark, data_dir):
    groups = defaultdict(list)
    for publication, parts in publications(data_dir, "register_files").items():
        accepted_cnpjs = set()
        for values in reversed(get_line_values(parts)):
            outcome = find_failed_rule(values) or (
                "superseded" if values[0] in accepted_cnpjs else "kept"
            )
            accepted_cnpjs |= {values[0]} if outcome == "kept" else set()
            groups[(*publication, outcome)].append(values)
    expected = []
    for key, group in groups.items():
        assets = [values[-1] for values in group if values[-1] is not None]
        expected.append(
            (
                *key,
                len(group),
                len({values[0] for values in group} - {None}),
                sum(assets) if assets else None,
            )
        )
    assert_same_rows(files.register_funnel(spark, data_dir), expected)


def expected_history(data_dir: str) -> list[tuple]:
    snapshots = {
        name: build_register(parts)
        for (name, _), parts in publications(data_dir, "register_files").items()
    }
    next_snapshot = dict(pairwise(snapshots))
    rows = []
    for cnpj in set().union(*snapshots.values()):
        states = [(name, funds.get(cnpj)) for name, funds in snapshots.items()]
        runs = [
            list(run)
            for state, run in groupby(states, key=lambda item: item[1])
            if state
        ]
        rows += [
            (cnpj, version, run[0][0], next_snapshot.get(run[-1][0]), *run[0][1])
            for version, run in enumerate(runs, 1)
        ]
    return rows


def test_history_has_one_version_per_run_of_unchanged_attributes(spark, data_dir):
    assert_same_rows(
        files.register_history(spark, data_dir), expected_history(data_dir)
    )


def test_incremental_history_merge_matches_full_rebuild(spark, awkward_dir, tmp_path):
    all_pieces = read_rows(awkward_dir, "register_files")
    for step, n_landed in enumerate((1, 3, 4, 6, 6)):
        data_dir = write_tables(
            tmp_path / f"day{step}", register_files=all_pieces[:n_landed]
        )
        assert_same_rows(
            files.register_history(spark, data_dir, f"{tmp_path}/kept"),
            expected_history(data_dir),
        )
