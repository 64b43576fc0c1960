"""Parses published CSV and ZIP files into typed rows.

A publication is identified by file name and publication time. It arrives in pieces, each a complete
CSV with its own header or a complete archive of such CSVs. Column layouts vary between pieces, which
Spark's CSV reader cannot handle in one pass, so each header is resolved once and used to parse its lines.

The result is called a scan. It has one row per non-empty line, with lineage columns, ``line_no``,
the raw ``line`` and the typed fields. A piece is unreadable if its archive is corrupt or any CSV
in it lacks a required column; it yields no data lines, only rows with a null ``line_no``.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.functions.formats import (
    ENCODING,
    parse_date,
    parse_number,
    parse_text,
    split_fields,
    unquote,
)
from fundmill.session import repartition_for_compute
from fundmill.sources.archives import expand_archives

ARCHIVE_SUFFIX = ".zip"
# Quarantine reason for an unreadable piece.
UNREADABLE = "unreadable"

PUBLICATION_KEY = ["file_name", "published_at"]
FILE_ORDER_COLUMNS = ["piece_id", "member_pos", "line_no"]


class Publication(NamedTuple):
    """One version of a published file."""

    file_name: str
    published_at: datetime


class CsvField(NamedTuple):
    """A required CSV column: its uppercase header, output column name and parser."""

    header: str
    name: str
    parse: Callable[[Column], Column]


PRICE_FIELDS = (
    CsvField("CNPJ_FUNDO", "cnpj", parse_text),
    CsvField("DT_COMPTC", "ref_date", parse_date),
    CsvField("VL_QUOTA", "quota", parse_number),
)
REGISTER_FIELDS = (
    CsvField("CNPJ_FUNDO", "cnpj", parse_text),
    CsvField("DENOM_SOCIAL", "denom_social", parse_text),
    CsvField("CLASSE", "classe", parse_text),
    CsvField("RENTAB_FUNDO", "rentab_fundo", parse_text),
    CsvField("SIT", "sit", parse_text),
    CsvField("CONDOM", "condom", parse_text),
    CsvField("TAXA_PERFM", "taxa_perfm", parse_number),
    CsvField("TAXA_ADM", "taxa_adm", parse_number),
    CsvField("VL_PATRIM_LIQ", "vl_patrim_liq", parse_number),
)


def _find_field_positions(header_line: Column, fields: Sequence[CsvField]) -> Column:
    """Return each field's 1-based position in a header line, or 0 if it is missing."""
    actual_headers = F.transform(
        split_fields(F.upper(F.translate(header_line, "\r\n", ""))), unquote
    )
    required_headers = F.lit([field.header for field in fields])
    return F.transform(
        required_headers,
        lambda header: F.array_position(actual_headers, header).cast("int"),
    )


def _parse_lines(
    lines: DataFrame, lineage_columns: Sequence[str], fields: Sequence[CsvField]
) -> DataFrame:
    """Extract and parse the fields of each ``line`` using its ``positions``."""
    passthrough_columns = [*lineage_columns, "line_no", "line"]
    raw_values = [
        unquote(F.get("cells", F.col("positions")[index] - 1)).alias(field.name)
        for index, field in enumerate(fields)
    ]
    return (
        lines.withColumn("cells", split_fields(F.col("line")))
        # The generator blocks predicate pushdown, so each line is split once regardless of downstream filters.
        .select(*passthrough_columns, F.inline(F.array(F.struct(*raw_values)))).select(
            *passthrough_columns,
            *(field.parse(F.col(field.name)).alias(field.name) for field in fields)
        )
    )


def _scan_blocks(blocks: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Scan each row's CSV ``content``, also validating the ``headers`` of the other CSVs in the same piece."""
    text = F.col("text")
    other_headers_valid = F.forall(
        "headers",
        lambda line: ~F.array_contains(_find_field_positions(line, fields), 0),
    )
    is_readable = ~F.array_contains("positions", 0) & other_headers_valid
    lines = (
        # Parsing costs far more than the shuffle, and the data may be skewed toward one archive or row group.
        repartition_for_compute(
            blocks, "file_name", "piece_id", "member_pos", "lines_before"
        )
        .withColumn("text", F.decode("content", ENCODING))
        .withColumn(
            "positions", _find_field_positions(F.substring_index(text, "\n", 1), fields)
        )
        .withColumn(
            "lines", F.when(is_readable, F.array_remove(F.split(text, r"\r?\n"), ""))
        )
        .select("*", F.posexplode_outer("lines").alias("index", "line"))
        .filter(~F.col("index").eqNullSafe(0))
        .withColumn("line_no", F.col("lines_before") + F.col("index"))
    )
    return _parse_lines(
        lines, blocks.drop("content", "headers", "lines_before").columns, fields
    )


def _with_single_member_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({"member_pos": F.lit(1), "member_name": F.col("file_name")})


def _get_uncompressed_blocks(pieces: DataFrame) -> DataFrame:
    block_defaults = {
        "headers": F.array().cast("array<string>"),
        "lines_before": F.lit(0).cast("bigint"),
    }
    return _with_single_member_columns(pieces.filter(~is_archive())).withColumns(
        block_defaults
    )


def is_archive() -> Column:
    """Return a predicate matching rows from ZIP files."""
    return F.col("file_name").endswith(ARCHIVE_SUFFIX)


def scan_csv_pieces(pieces: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Scan the uncompressed CSV pieces. Does not require Python on the executors."""
    return _scan_blocks(_get_uncompressed_blocks(pieces), fields)


def scan_archive_pieces(
    pieces: DataFrame, fields: Sequence[CsvField], **options
) -> DataFrame:
    """Scan every member of the archive pieces. Keyword arguments are passed to `expand_archives`."""
    return _scan_blocks(expand_archives(pieces.filter(is_archive()), **options), fields)


def scan_pieces(pieces: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Scan both CSV and ZIP pieces."""
    return _scan_blocks(
        _get_uncompressed_blocks(pieces).unionByName(
            expand_archives(pieces.filter(is_archive()))
        ),
        fields,
    )


def scan_text_files(raw_lines: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Scan complete CSV files of any size from Spark's text source, which reads them in input splits.

    ``raw_lines`` has each line's bytes in ``content`` and its split offset as ``piece_id``. The resulting
    ``line_no`` orders lines within a split, but is not the line number in the file.
    """
    lines = _with_single_member_columns(raw_lines).withColumns(
        {
            "line_no": F.monotonically_increasing_id(),
            "line": F.decode("content", ENCODING),
        }
    )
    # Small enough to broadcast: one row per file.
    file_headers = F.broadcast(
        raw_lines.filter("piece_id = 0")
        .withColumn("line_no", F.monotonically_increasing_id())
        .groupBy("file_name")
        .agg(F.decode(F.min_by("content", "line_no"), ENCODING).alias("header"))
        .withColumn("positions", _find_field_positions(F.col("header"), fields))
    )
    is_readable = ~F.array_contains("positions", 0)
    is_header = F.col("line") == F.col("header")
    lines_with_positions = (
        lines.join(file_headers, "file_name")
        .filter(
            F.when(is_readable, ~is_header & (F.col("line") != "")).otherwise(is_header)
        )
        .withColumns(
            {name: F.when(is_readable, F.col(name)) for name in ("line_no", "line")}
        )
    )
    return _parse_lines(
        lines_with_positions,
        _with_single_member_columns(raw_lines).drop("content").columns,
        fields,
    )


def filter_by_publications(
    df: DataFrame, publications: Sequence[Publication]
) -> DataFrame:
    """Filter to the given publications and add ``load_order``, their 1-based position in the list."""
    file_names = [name for name, _ in publications]
    timestamps = [
        F.lit(published_at.isoformat()).cast("timestamp_ntz")
        for _, published_at in publications
    ]
    publication_keys = F.arrays_zip(
        F.lit(file_names).alias("file_name"), F.array(*timestamps).alias("published_at")
    )
    return (
        # Both predicates are pushed down to the file scan, so the content of other files is not read.
        df.filter(
            F.col("file_name").isin(file_names) & F.col("published_at").isin(timestamps)
        )
        .withColumn(
            "load_order", F.array_position(publication_keys, F.struct(*PUBLICATION_KEY))
        )
        .filter("load_order > 0")
    )


def get_readable_lines(scan: DataFrame) -> DataFrame:
    """Return the data lines of a scan, excluding the placeholder rows for unreadable pieces."""
    return scan.filter(F.isnotnull("line_no"))


def get_unreadable_pieces(scan: DataFrame) -> DataFrame:
    """Return the distinct keys of the unreadable pieces in a scan."""
    return (
        scan.filter(F.isnull("line_no")).select(*PUBLICATION_KEY, "piece_id").distinct()
    )
