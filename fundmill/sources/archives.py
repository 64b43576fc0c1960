"""ZIP archive extraction on the executors, since Spark has no built-in ZIP reader."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundmill.functions.formats import ENCODING

BLOCK_BYTES = 4 << 20

_BLOCK_COLUMNS = (
    "headers array<string>, member_pos int, member_name string, lines_before bigint"
)
# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def _try_open_archive(content: bytes) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in archive.infolist():
            with archive.open(member) as stream:
                # A member's checksum is only verified once it has been read to EOF.
                while stream.read(BLOCK_BYTES):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return archive


def _read_header(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str:
    with archive.open(member) as stream:
        return stream.readline().decode(ENCODING)


def _iter_blocks(content: bytes, block_bytes: int) -> Iterator[dict]:
    archive = _try_open_archive(content)
    if archive is None:
        yield {"content": b""}
        return
    members = [member for member in archive.infolist() if not member.is_dir()]
    headers = sorted({_read_header(archive, member) for member in members})
    for position, member in enumerate(members, start=1):
        metadata = {
            "headers": headers,
            "member_pos": position,
            "member_name": member.filename,
        }
        with archive.open(member) as stream:
            header, lines_before = stream.readline(), 0
            while body := stream.read(block_bytes) + stream.readline():
                yield {
                    **metadata,
                    "lines_before": lines_before,
                    "content": header + body,
                }
                if stream.peek(1):
                    lines_before += sum(
                        line not in (b"", b"\r") for line in body.split(b"\n")
                    )


def expand_archives(archives: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split each archive member into line-aligned blocks, each prefixed with the member's header.

    Members are streamed, so a decompressed archive never has to fit in memory. ``headers`` holds
    the header lines of all of the archive's members, and ``lines_before`` counts the member's
    non-empty lines in earlier blocks. A corrupt archive yields one empty block with null ``headers``.
    """
    schema = StructType(
        [*archives.schema, *StructType.fromDDL(_BLOCK_COLUMNS)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for block in _iter_blocks(row["content"], block_bytes):
                    buffered_rows.append({**row, **block})
                    buffered_bytes += len(block["content"])
                    if buffered_bytes >= block_bytes:
                        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                        buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return archives.mapInArrow(expand_batches, schema)
