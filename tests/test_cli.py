"""End-to-end CLI tests, from landing-zone files to report output."""

import pytest

from fundmill.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_then_search_and_report(spark, awkward_dir, tmp_path, capsys):
    main(["refresh", "--landing", awkward_dir, "--warehouse", f"{tmp_path}/warehouse"])
    assert "2019-12" in capsys.readouterr().out

    source_args = ["--data", awkward_dir, "--warehouse", f"{tmp_path}/warehouse"]
    main(["search", "nvo novo", *source_args])
    assert "NOVO" in capsys.readouterr().out
    main(["returns", "master", "--start", "2019-12-01", *source_args])
    assert "2019-12-02" in capsys.readouterr().out
    main(["performance", "master", "--benchmark", "ibov", *source_args])
    assert "Beta!" in capsys.readouterr().out

    main(
        [
            "compare",
            "master",
            "new",
            "--benchmark",
            "ibov",
            "--output",
            f"{tmp_path}/report",
            *source_args,
        ]
    )
    details = spark.read.parquet(f"{tmp_path}/report/details")
    assert {row.label for row in details.collect()} == {"Beta!", "NOVO", "IBOV"}


def test_missing_warehouse_raises(awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="run a refresh first"):
        main(["returns", "cdi", "--data", awkward_dir, "--warehouse", str(tmp_path)])
