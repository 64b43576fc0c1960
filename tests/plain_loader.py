"""Row-by-row reference implementation of the load rules in plain Python, used to verify the Spark results."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime
from functools import cache
from typing import NamedTuple

from fundmill.plans.files_sql import LISTING_CATALOG
from tests.support import read_rows, collect_rows, run_sql

SENTINEL_DATE = date(1900, 1, 1)


def _parse_number(text: str) -> float | None:
    return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None


def _parse_date(text: str, shape: str = r"\d{4}-\d\d-\d\d") -> date | None:
    try:
        return date.fromisoformat(text) if re.fullmatch(shape, text) else None
    except ValueError:
        return None


def _parse_text(text: str) -> str | None:
    return text or None


_COLUMN_PARSERS = {
    "price_files": {
        "CNPJ_FUNDO": _parse_text,
        "DT_COMPTC": _parse_date,
        "VL_QUOTA": _parse_number,
    },
    "register_files": {
        **dict.fromkeys(
            ["CNPJ_FUNDO", "DENOM_SOCIAL", "CLASSE", "RENTAB_FUNDO", "SIT", "CONDOM"],
            _parse_text,
        ),
        **dict.fromkeys(["TAXA_PERFM", "TAXA_ADM", "VL_PATRIM_LIQ"], _parse_number),
    },
}


class ParsedLine(NamedTuple):
    piece_id: int
    member_pos: int
    member_name: str
    line_no: int
    values: tuple


def _parse_piece(
    piece_id: int, file_name: str, content: bytes, column_parsers: dict
) -> list[ParsedLine] | None:
    members = [(file_name, content)]
    if file_name.endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [
                (member.filename, archive.read(member)) for member in archive.infolist()
            ]
        except zipfile.BadZipFile:
            return None
    lines = []
    for member_pos, (member_name, data) in enumerate(members, start=1):
        reader = csv.reader(
            io.StringIO(data.decode("latin-1"), newline=""), delimiter=";"
        )
        header = [column.upper() for column in next(reader, [])]
        if not set(column_parsers) <= set(header):
            return None
        for line_no, fields in enumerate(filter(None, reader), start=1):
            record = dict(zip(header, fields, strict=False))
            values = tuple(
                parse(record.get(column, ""))
                for column, parse in column_parsers.items()
            )
            lines.append(ParsedLine(piece_id, member_pos, member_name, line_no, values))
    return lines


@cache
def publications(
    data_dir: str, table: str
) -> dict[tuple[str, datetime], list[list[ParsedLine] | None]]:
    """Return each publication's parsed lines, grouped by piece in file order. Unreadable pieces are None."""
    pieces_by_publication = defaultdict(list)
    for piece_id, name, published_at, content in sorted(read_rows(data_dir, table)):
        pieces_by_publication[name, published_at].append(
            _parse_piece(piece_id, name, content, _COLUMN_PARSERS[table])
        )
    return dict(sorted(pieces_by_publication.items()))


def flatten_lines(pieces: list[list[ParsedLine] | None]) -> list[ParsedLine]:
    return [line for piece in pieces for line in piece or []]


def get_line_values(pieces: list[list[ParsedLine] | None]) -> list[tuple]:
    return [line.values for line in flatten_lines(pieces)]


def find_failed_rule(values: tuple) -> str | None:
    cnpj, _, _, _, status, fund_structure, _, _, net_assets = values
    rules = {
        "no_id": cnpj is None,
        "inactive": status != "EM FUNCIONAMENTO NORMAL",
        "not_open": fund_structure != "Aberto",
        "no_assets": net_assets == 0,
    }
    return next((rule for rule, failed in rules.items() if failed), None)


def build_register(pieces: list) -> dict[str, tuple]:
    return {
        v[0]: (*v[1:4], v[6] or 0.0, v[7] or 0.0)
        for v in get_line_values(pieces)
        if not find_failed_rule(v)
    }


def group_prices_by_month(pieces: list, funds) -> dict[tuple, dict]:
    """Group a publication's prices for the given funds by (year, month), then by (cnpj, date)."""
    prices_by_month = defaultdict(dict)
    for cnpj, ref_date, quota in get_line_values(pieces):
        if ref_date and cnpj in funds:
            prices_by_month[ref_date.year, ref_date.month][cnpj, ref_date] = quota
    return prices_by_month


class PlainWarehouse:
    """In-memory reference warehouse that loads files sequentially into dictionaries."""

    def __init__(self, data_dir: str, empty: bool = False):
        def read_initial_rows(table_name: str) -> list[tuple]:
            return [] if empty else read_rows(data_dir, table_name)

        self.data_dir = data_dir
        self.as_of = datetime.max
        self.register = {row[0]: row[1:] for row in read_initial_rows("fund_register")}
        self.rates = dict(read_initial_rows("cdi_rates"))
        self.manifest = dict(read_initial_rows("loaded_files"))
        self.months = defaultdict(dict)
        self.sources = {}
        self.log = []
        for _, cnpj, ref_date, quota in sorted(read_initial_rows("quotas")):
            if ref_date:
                self.months[ref_date.year, ref_date.month][cnpj, ref_date] = quota

    def entries(self, folder: str) -> list[tuple[str, datetime]]:
        listing_ids = [
            row[0]
            for row in read_rows(self.data_dir, "listings")
            if row[1] == folder and row[2] <= self.as_of
        ]
        catalog = sorted(collect_rows(run_sql(self.data_dir, LISTING_CATALOG)))
        return [row[3:5] for row in catalog if row[0] == max(listing_ids, default=None)]

    def landed_prices(self) -> list[tuple[str, datetime, list]]:
        landed = publications(self.data_dir, "price_files")
        return [
            (*entry, landed[entry])
            for entry in self.entries("daily/HIST") + self.entries("daily")
            if entry in landed
        ]

    def load_register(self) -> "PlainWarehouse":
        latest_entry = max(
            self.entries("register"), key=lambda entry: entry[1], default=None
        )
        if pieces := publications(self.data_dir, "register_files").get(latest_entry):
            self.register = build_register(pieces)
        return self

    def load_prices(self) -> "PlainWarehouse":
        pending_files = [
            file
            for file in self.landed_prices()
            if file[1].date() > self.manifest.get(file[0], SENTINEL_DATE)
        ]
        source_by_month = {}
        for name, published_at, pieces in pending_files:
            for month, prices in group_prices_by_month(pieces, self.register).items():
                self.months[month], source_by_month[month] = prices, name
            self.manifest[name] = published_at.date()
        self.sources |= source_by_month
        for name, published_at in {
            name: published_at for name, published_at, _ in pending_files
        }.items():
            row_counts = [
                len(self.months[month])
                for month, source in source_by_month.items()
                if source == name
            ]
            self.log.append(
                (self.as_of, name, published_at, len(row_counts), sum(row_counts))
            )
        return self

    def load_rates(self) -> "PlainWarehouse":
        contents = dict(read_rows(self.data_dir, "rate_files"))
        for name in sorted(
            {name for name, _ in self.entries("rates")} - set(self.manifest)
        ):
            ref_date = _parse_date(name[:8], r"\d{8}")
            raw_rate = contents.get(name, "").split("\n")[0].strip()
            if ref_date and re.fullmatch(r"\d{1,9}", raw_rate):
                self.rates.setdefault(ref_date, int(raw_rate) / 100)
                self.manifest[name] = SENTINEL_DATE
        return self

    def load_all(self) -> "PlainWarehouse":
        return self.load_register().load_prices().load_rates()

    def prices(self) -> list[tuple]:
        return [
            (*key, quota, self.sources.get(month))
            for month, prices in self.months.items()
            for key, quota in prices.items()
        ]
