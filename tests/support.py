"""Helpers for building test inputs and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundmill.plans.common_sql import RETURNS_CTES
from fundmill.sources.tables import SCHEMAS

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so use this only for configs left at their defaults."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file with the schema of the input table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    return collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted(collect_rows(actual), key=_row_sort_key)
    expected = sorted(collect_rows(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def csv_bytes(*lines: str, line_end: str = "\n") -> bytes:
    """Encode lines as a Latin-1 CSV file, matching the source format."""
    return "".join(line + line_end for line in lines).encode("latin-1")


def zip_bytes(members: dict[str, bytes]) -> bytes:
    """Build an in-memory ZIP archive with its members in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def html_page(*entries: tuple[str, str]) -> str:
    """Build an HTML directory listing from (file name, timestamp) pairs."""
    rows = "".join(
        f'<tr><td><a href="{name}">{name}</a></td><td>{timestamp}  </td><td>1M</td></tr>\n'
        for name, timestamp in entries
    )
    return f"<html><body><table><tr><th>Name</th></tr>\n{rows}</table></body></html>"


@cache
def trigrams(folded: str) -> frozenset[str]:
    """Return the character trigrams of each word in normalized text, padding words with a space on both sides."""
    return frozenset(
        f" {word} "[start : start + 3]
        for word in folded.split()
        for start in range(len(word))
    )


def find_connected_components(
    nodes: Iterable[str], edges: Iterable[Sequence[str]]
) -> dict[str, set[str]]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def build_spanning_forest(edges: Sequence[tuple]) -> list[tuple]:
    """Build a spanning forest with Kruskal's algorithm. Edges must be (src, dst, ...) tuples sorted best first."""
    components = {node: {node} for edge in edges for node in edge[:2]}
    forest = []
    for edge in edges:
        if edge[0] not in components[edge[1]]:
            merged = components[edge[0]] | components[edge[1]]
            components.update(dict.fromkeys(merged, merged))
            forest.append(edge)
    return forest


def daily_returns(data_dir: str) -> pd.DataFrame:
    """Return daily fund returns pivoted to one row per business day and one column per fund."""
    returns = run_sql(data_dir, f"WITH {RETURNS_CTES} SELECT * FROM daily").to_pandas()
    business_days = sorted({row[0] for row in read_rows(data_dir, "cdi_rates")})
    return returns.pivot(index="ref_date", columns="cnpj", values="r").reindex(
        business_days
    )
