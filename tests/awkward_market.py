"""A small synthetic market dataset covering the edge cases and data quality issues that the schemas allow."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.support import (
    csv_bytes,
    day,
    html_page,
    parse_timestamp,
    write_tables,
    zip_bytes,
)

_ALL_DAYS = [day("2018-01-01") + timedelta(offset) for offset in range(800)]
_WEEKDAYS = [date for date in _ALL_DAYS if date.weekday() < 5]
_BUSINESS_DAYS = [date for index, date in enumerate(_WEEKDAYS) if index % 40 != 7]

_PRICE_HEADER = "CNPJ_FUNDO;DT_COMPTC;VL_QUOTA"
_REGISTER_HEADER = "CNPJ_FUNDO;DENOM_SOCIAL;SIT;CONDOM;VL_PATRIM_LIQ;TAXA_PERFM;TAXA_ADM;CLASSE;RENTAB_FUNDO"
_ACTIVE_OPEN_FIELDS = "EM FUNCIONAMENTO NORMAL;Aberto"


def _build_series() -> tuple[list, list]:
    rng = random.Random(7)
    market_returns = {date: rng.gauss(0, 0.01) for date in _ALL_DAYS}

    def simulate_prices(
        cnpj: str, dates: list, beta: float, noise: float
    ) -> list[tuple]:
        price, rows = 10.0, []
        for date in dates:
            price *= math.exp(beta * market_returns[date] + rng.gauss(0.0002, noise))
            rows.append((cnpj, date, price))
        return rows

    def corrupt_prices(rows: list[tuple], factors: dict) -> list[tuple]:
        return [
            (
                cnpj,
                date,
                None if factors.get(i, 1) is None else price * factors.get(i, 1),
            )
            for i, (cnpj, date, price) in enumerate(rows)
        ]

    rows = [
        *simulate_prices("master", _BUSINESS_DAYS, 1, 0.0002),
        *simulate_prices("feeder", _BUSINESS_DAYS[30:], 1, 0.0002),
        *simulate_prices("holidays", _WEEKDAYS, 0.4, 0.004),
        *simulate_prices(
            "paused", _BUSINESS_DAYS[:100] + _BUSINESS_DAYS[190:], -0.5, 0.01
        ),
        *simulate_prices("closed", _BUSINESS_DAYS[:310], 0.7, 0.01),
        *simulate_prices("monthly", _ALL_DAYS[::30], 0.2, 0.02),
        *corrupt_prices(
            simulate_prices("typos", _BUSINESS_DAYS, 0, 0.00001),
            {20: 100, 150: 0.1, len(_BUSINESS_DAYS) - 1: 10},
        ),
        *corrupt_prices(
            simulate_prices("broken", _BUSINESS_DAYS, 0.5, 0.005),
            {0: None, 9: 0, 10: -1, 40: math.nan, 41: math.inf},
        ),
        *[("flat", date, 5.0) for date in _BUSINESS_DAYS],
        *[
            ("split", date, 8.0 if i < 350 else 2.0)
            for i, date in enumerate(_BUSINESS_DAYS)
        ],
        *[("never priced", date, None) for date in _BUSINESS_DAYS[:30]],
        ("one day", day("2019-03-02"), 1.0),
        ("", day("2019-03-04"), 1.0),
        ("undated", None, 1.0),
        ("master", None, 3.0),
        ("master", day("1900-01-01"), 7.0),
        ("ancient", day("1989-12-28"), 1.0),
        ("ancient", day("1990-01-01"), 1.1),
        ("ancient", day("1990-02-01"), 1.21),
        ("ancient", day("2100-01-02"), 9.0),
    ]
    late_rows = [rows.pop(index) for index in (1300, 1200, 700)]
    duplicates = [row for row in rows if row[0] == "master"] * 5
    corrections = [
        ("holidays", _WEEKDAYS[50], None),
        ("holidays", _WEEKDAYS[60], 11.0),
        ("broken", _BUSINESS_DAYS[9], 10.0),
    ]
    quotas = [
        (row_id, *row)
        for row_id, row in enumerate(
            rows + duplicates + late_rows + corrections, start=-5
        )
    ]
    index_days = [
        date for i, date in enumerate(_WEEKDAYS) if i % 25 != 3 and not 200 < i < 208
    ]
    index_rows = corrupt_prices(
        simulate_prices("", index_days, 1, 0.001), {30: None, 90: 0}
    )
    return quotas, [row[1:] for row in index_rows]


def _build_register() -> list[tuple]:
    return [
        ("master", "ALFA MASTER FUNDO DE AÇÕES", "Ações", "Ibovespa", 20.0, 0.5),
        ("feeder", " alfa\xa0Master Fundo de Acoes", "Ações", "x IBOV", 0.0, 1.5),
        ("holidays", "ALFA MASTER FUNDO DE ACOES", "Ações", None, 0.0, 0.0),
        ("paused", "Alfa\tFundo Master de Ações", "ações", "DI", 10.0, 3.0),
        ("typos", "D'OURO Nº 1 ½", "Renda Fixa", "DI", 0.0, 0.2),
        ("broken", "ALFA MASTER FUNDO DE AÇÕES II", "Ações", "DI", 0.0, 1.0),
        ("flat", "ALFA MASTER FUNDO DE AÇÕES", "Ações", None, 0.0, -1.0),
        ("split", "   ", None, None, 0.0, 1.0),
        ("monthly", None, "Renda Fixa", None, 0.0, 1.0),
        ("no prices", "基金", "unclassified", None, 0.0, 1.0),
    ]


def _build_requests() -> list[tuple]:
    fund_gap_start = _BUSINESS_DAYS[99]
    index_gap_start = _WEEKDAYS[200]
    requests = [
        (["master", "feeder", "flat", "ibov", "typos"], None, None, None, None),
        (["master", "master", None, "unknown", "cdi"], None, None, "ibov", False),
        (["paused", "closed", "broken"], None, None, "ibov", True),
        (["master", "unknown"], None, None, "cdi", True),
        (["master", "holidays"], None, None, "IBOV", False),
        (None, None, None, "ibov", True),
        ([], day("2019-01-01"), day("2019-01-20"), None, None),
        (["master"], day("2019-02-01"), day("2019-01-01"), None, None),
        (["master", "ancient"], day("1900-01-01"), day("2200-01-01"), None, None),
        (["ancient", "monthly", "never priced"], None, None, None, None),
        (["typos", "split"], _BUSINESS_DAYS[20], _BUSINESS_DAYS[20], None, None),
        (["split", "closed"], None, None, None, None),
        *[
            (["paused"], fund_gap_start + timedelta(days), None, None, None)
            for days in (6, 7)
        ],
        *[
            (["ibov", "master"], index_gap_start + timedelta(days), None, "ibov", None)
            for days in (7, 8)
        ],
    ]
    return [
        (request_id, parse_timestamp("2020-01-01 09:00"), *request)
        for request_id, request in enumerate(requests)
    ]


def _build_searches() -> list[tuple]:
    queries = [
        "alfa master fundo de ações",
        "ＡＬＦＡ",
        "mastre alfa",
        "d ouro no 1",
        None,
        "  ",
        "📈",
        "zzz",
        "ii",
        "de",
    ]
    rows = [
        (
            search_id,
            parse_timestamp("2020-01-01 09:00"),
            query,
            "feeder" if search_id % 2 else None,
        )
        for search_id, query in enumerate(queries)
    ]
    return rows + rows[:2]


def _build_price_files() -> list[tuple]:
    archive = zip_bytes(
        {
            "z.csv": csv_bytes(
                _PRICE_HEADER,
                "master;2019-11-01;1",
                "master;2019-12-02;2",
                "new;2019-12-02;4",
                "new;2019-12-03;4",
            ),
            "a.csv": csv_bytes(
                "vl_quota;x;dt_comptc;cnpj_fundo",
                "1.5;;2019-11-01;master",
                "",
                "3;;2019-10-01;feeder",
            ),
        }
    )
    invalid_archive = zip_bytes(
        {
            "a.csv": csv_bytes(_PRICE_HEADER, "master;2019-09-02;9"),
            "b.csv": b"CNPJ_FUNDO\n",
        }
    )
    december_csv = csv_bytes(
        '"Cnpj_Fundo";Observação;DT_COMPTC;VL_QUOTA',
        '"master";"a; ""b""";2019-12-02;2.5;surplus',
        "master;;2019-12-03;3",
        "master ;;2019-12-03;3",
        ";;2019-12-03;3",
        "feeder;;03/12/2019;3",
        "feeder;;2019-02-30;3",
        "feeder;;2019-12-04;1,25",
        "feeder;;2019-12-05;-1",
        "feeder;;2019-12-06;1e3",
        "new;;2019-12-03;5",
        "feeder",
        line_end="\r\n",
    )
    files = [
        ("inf_diario_fi_2019.zip", "2020-02-01 10:00", archive),
        ("inf_diario_fi_2019.zip", "2020-02-01 10:00", archive[:60]),
        ("inf_diario_fi_2019.zip", "2020-02-01 10:00", invalid_archive),
        ("inf_diario_fi_201912.csv", "2020-01-05 08:00", december_csv),
        (
            "inf_diario_fi_201912.csv",
            "2020-01-05 08:00",
            csv_bytes(_PRICE_HEADER, "master;2019-12-03;"),
        ),
        ("inf_diario_fi_201912.csv", "2020-01-05 08:00", b""),
        (
            "inf_diario_fi_202001.csv",
            "2020-01-05 08:00",
            csv_bytes(_PRICE_HEADER, "master;2020-01-02;4", "flat;2020-01-02;5"),
        ),
        (
            "inf_diario_fi_202001.csv",
            "2020-01-05 20:00",
            csv_bytes(_PRICE_HEADER, "master;2020-01-02;4.0", "flat;2020-01-02;"),
        ),
        ("inf_diario_fi_202001.csv", "2020-01-06 20:00", csv_bytes(_PRICE_HEADER)),
        (
            "inf_diario_fi_202001.csv",
            "2020-01-07 20:00",
            csv_bytes(_PRICE_HEADER, "master;2020-01-03;6"),
        ),
        (
            "inf_diario_fi_202002.csv",
            "2020-02-04 08:00",
            csv_bytes(_PRICE_HEADER, "stranger;2020-02-03;1"),
        ),
    ]
    return [
        (row_id, name, parse_timestamp(time), content)
        for row_id, (name, time, content) in enumerate(files)
    ]


def _build_register_files() -> list[tuple]:
    snapshots = [
        (
            "20200101",
            "2020-01-02 01:00",
            [
                f"master;ALFA ANTIGO;{_ACTIVE_OPEN_FIELDS};10;20;1;Ações",
                f"feeder;BETA;{_ACTIVE_OPEN_FIELDS};;;",
                f"flat;;{_ACTIVE_OPEN_FIELDS};1",
            ],
        ),
        (
            "20200101",
            "2020-01-02 01:00",
            [
                f'master;"ALFA ""A""; B";{_ACTIVE_OPEN_FIELDS};-5;12.5;',
                "master;EXTINTO;CANCELADA;Aberto;10",
            ],
        ),
        (
            "20200115",
            "2020-01-16 01:00",
            [
                f"master;GAMA;{_ACTIVE_OPEN_FIELDS};1",
                f"split;gama;{_ACTIVE_OPEN_FIELDS};0.00",
            ],
        ),
        (
            "20200115",
            "2020-01-17 01:00",
            [
                f"feeder;BETA;{_ACTIVE_OPEN_FIELDS};N/D;0;0.0",
                f";SEM ID;{_ACTIVE_OPEN_FIELDS};1",
                "flat;;;Aberto;1",
            ],
        ),
        (
            "20200201",
            "2020-02-05 06:00",
            [
                f"master;Beta!;{_ACTIVE_OPEN_FIELDS};1",
                f"feeder;BETA;{_ACTIVE_OPEN_FIELDS};1",
                f"new;NOVO;{_ACTIVE_OPEN_FIELDS};1",
                f"flat;;{_ACTIVE_OPEN_FIELDS};1",
            ],
        ),
        (
            "20200202",
            "2020-02-05 06:00",
            [
                "feeder;BETA;EM FUNCIONAMENTO NORMAL;Fechado;1",
                f"flat;;{_ACTIVE_OPEN_FIELDS};2",
            ],
        ),
    ]
    return [
        (
            row_id,
            f"inf_cadastral_fi_{file_date}.csv",
            parse_timestamp(time),
            csv_bytes(_REGISTER_HEADER, *lines),
        )
        for row_id, (file_date, time, lines) in enumerate(snapshots)
    ]


def _build_listings() -> list[tuple]:
    first_crawl = parse_timestamp("2020-01-05 12:00")
    second_crawl = parse_timestamp("2020-02-05 12:00")
    december_entry = ("inf_diario_fi_201912.csv", "2020-01-05 08:00")
    daily_page = html_page(
        december_entry,
        ("inf_diario_fi_202001.csv", "2020-01-05 20:00"),
        ("inf_diario_fi_202002.csv", "2020-02-04 08:00"),
        ("inf_diario_fi_202003.csv", "2020-02-05 08:00"),
        ("inf_diario_fi_202004.csv", "2020-02-30 08:00"),
        ("inf_diario_fi_202001.csv.bak", "2020-01-07 20:00"),
        december_entry,
    )
    snapshots = [
        (f"inf_cadastral_fi_{file_date}.csv", "2020-02-05 06:00")
        for file_date in ("20200201", "20200202")
    ]
    pages = [
        (
            "register",
            first_crawl,
            html_page(("inf_cadastral_fi_20200101.csv", "2020-01-02 01:00")),
        ),
        (
            "daily",
            first_crawl,
            html_page(december_entry, ("inf_diario_fi_202001.csv", "2020-01-05 08:00")),
        ),
        ("rates", first_crawl, "20180101.txt 20200401.txt"),
        ("register", second_crawl, html_page(*snapshots)),
        (
            "daily/HIST",
            second_crawl,
            html_page(("inf_diario_fi_2019.zip", "2020-02-01 10:00")),
        ),
        (
            "daily",
            second_crawl,
            daily_page + html_page(("inf_diario_fi_202001.csv", "2020-01-07 20:00")),
        ),
        (
            "rates",
            second_crawl,
            "\t".join(name for name, _ in _RATE_FILES)
            + "\r\n20200409.txt 20200401.txt",
        ),
        ("elsewhere", second_crawl, daily_page),
    ]
    return [(row_id, *page) for row_id, page in enumerate(pages)]


_RATE_FILES = [
    ("20180101.txt", "999"),
    ("20180102.txt", "999"),
    ("20200401.txt", " 000000415 \r\n1"),
    ("20200402.txt", "415"),
    ("20200402b.txt", "500"),
    ("20200403.txt", "N/D"),
    ("20200406.txt", "0000004150"),
    ("20200407.TXT", "415"),
    ("20200431.txt", "415"),
    ("readme.txt", ""),
]


def write_edge_case_market(output_dir: Path) -> str:
    """Write the edge-case market tables and return their directory."""
    quotas, index_prices = _build_series()
    rates = [
        (date, 6.4 - 0.25 * (index // 60)) for index, date in enumerate(_BUSINESS_DAYS)
    ]
    return write_tables(
        output_dir,
        quotas=quotas,
        fund_register=_build_register(),
        cdi_rates=rates + rates[:3],
        index_prices=index_prices,
        report_requests=_build_requests(),
        name_searches=_build_searches(),
        listings=_build_listings(),
        price_files=_build_price_files(),
        register_files=_build_register_files(),
        rate_files=_RATE_FILES,
        loaded_files=[("20180101.txt", day("1900-01-01"))] * 2
        + [("inf_diario_fi_2019.zip", day("2020-01-31"))],
    )
