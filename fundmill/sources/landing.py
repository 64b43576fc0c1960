"""Landing zone access: the catalog of published files and their raw contents."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.functions.formats import ENCODING
from fundmill.sources import listings, pieces
from fundmill.sources.filesystem import FileEntry, entries, exists, get_size_bytes
from fundmill.sources.pieces import CsvField, Publication
from fundmill.sources.tables import create_local_dataframe, read_table

_CONTENTS_SCHEMA = "piece_id bigint, file_name string, content binary"


class FileKind(NamedTuple):
    """A type of CSV publication: its landing table, landing directories and required columns."""

    table: str
    folders: Sequence[str]
    fields: Sequence[CsvField]


REGISTER_FILES = FileKind(
    "register_files", [listings.REGISTER_FOLDER], pieces.REGISTER_FIELDS
)
PRICE_FILES = FileKind("price_files", listings.PRICE_FOLDERS, pieces.PRICE_FIELDS)


class Landing(ABC):
    """The landing zone at ``path`` that a refresh reads from."""

    path: str

    @abstractmethod
    def catalog(self) -> DataFrame:
        """Return the currently listed files: ``folder``, ``pos`` (listing position), ``file_name`` and ``url_date``."""

    @abstractmethod
    def pieces(self, kind: FileKind) -> DataFrame:
        """Return the landed file pieces: ``piece_id``, ``file_name``, ``published_at`` and ``content``."""

    @abstractmethod
    def scan(self, kind: FileKind, publications: Sequence[Publication]) -> DataFrame:
        """Return the lines of one or more publications, with their ``load_order``. No other publications are read."""

    @abstractmethod
    def rate_files(self) -> DataFrame:
        """Return the landed rate files: ``file_name`` and ``content``."""


@dataclass(frozen=True)
class TableLanding(Landing):
    """A landing zone of listings and files saved as tables by a fetcher. Set ``as_of`` for a point-in-time view."""

    spark: SparkSession
    path: str
    as_of: datetime | None = None

    def catalog(self) -> DataFrame:
        pages = read_table(self.spark, self.path, "listings")
        if self.as_of:
            pages = pages.filter(
                F.col("fetched_at")
                <= F.lit(self.as_of.isoformat()).cast("timestamp_ntz")
            )
        return listings.explode_page_entries(
            listings.get_latest_pages(pages).select("folder", "body")
        )

    def pieces(self, kind: FileKind) -> DataFrame:
        return read_table(self.spark, self.path, kind.table)

    def scan(self, kind: FileKind, publications: Sequence[Publication]) -> DataFrame:
        has_archive = any(
            name.endswith(pieces.ARCHIVE_SUFFIX) for name, _ in publications
        )
        scan_fn = pieces.scan_pieces if has_archive else pieces.scan_csv_pieces
        return scan_fn(
            pieces.filter_by_publications(self.pieces(kind), publications), kind.fields
        )

    def rate_files(self) -> DataFrame:
        return read_table(self.spark, self.path, "rate_files")


@dataclass(frozen=True)
class FolderLanding(Landing):
    """A mirror of the publishers' four directories. Modification times (UTC) are used as publication times.

    CSV files are split across tasks by size. Archives are not splittable and must be under 2 GB.
    A publication may also be a directory of the same name that contains its pieces as numbered files.
    """

    spark: SparkSession
    path: str

    def catalog(self) -> DataFrame:
        rows = [
            (
                folder,
                pos,
                entry.name,
                None if folder == listings.RATE_FOLDER else entry.modified_at,
            )
            for folder in (*listings.FILE_NAME_FORMATS, listings.RATE_FOLDER)
            for pos, entry in enumerate(self._published([folder]).values(), start=1)
        ]
        return create_local_dataframe(
            self.spark,
            rows,
            "folder string, pos int, file_name string, url_date timestamp_ntz",
        )

    def pieces(self, kind: FileKind) -> DataFrame:
        return self._pieces_of(self._published(kind.folders))

    def scan(self, kind: FileKind, publications: Sequence[Publication]) -> DataFrame:
        binary_entries, text_entries = {}, {}
        for path, entry in self._published(kind.folders).items():
            if (entry.name, entry.modified_at) in publications:
                (
                    binary_entries
                    if entry.is_folder or entry.name.endswith(pieces.ARCHIVE_SUFFIX)
                    else text_entries
                )[path] = entry
        text_df = self._read(list(text_entries), "text").join(
            self._times(text_entries), "file_name"
        )
        lines, blocks = (
            pieces.filter_by_publications(df, publications)
            for df in (text_df, self._pieces_of(binary_entries))
        )
        return pieces.scan_pieces(blocks, kind.fields).unionByName(
            pieces.scan_text_files(lines, kind.fields)
        )

    def rate_files(self) -> DataFrame:
        rate_dir = f"{self.path}/{listings.RATE_FOLDER}"
        files = self._read(
            [rate_dir] if exists(self.spark, rate_dir) else [], "binaryFile"
        )
        return files.select("file_name", F.decode("content", ENCODING).alias("content"))

    def _published(self, folders: Sequence[str]) -> dict[str, FileEntry]:
        """Return the entries that match their directory's file name pattern, keyed by path."""
        return {
            f"{self.path}/{folder}/{entry.name}": entry
            for folder in folders
            for entry in entries(self.spark, f"{self.path}/{folder}")
            if fnmatchcase(entry.name, listings.file_name_glob(folder))
        }

    def _times(self, entries_by_path: dict[str, FileEntry]) -> DataFrame:
        rows = [(entry.name, entry.modified_at) for entry in entries_by_path.values()]
        return F.broadcast(
            create_local_dataframe(
                self.spark, rows, "file_name string, published_at timestamp_ntz"
            )
        )

    def _pieces_of(self, entries_by_path: dict[str, FileEntry]) -> DataFrame:
        single_part = self._read(
            [path for path, entry in entries_by_path.items() if not entry.is_folder],
            "binaryFile",
        )
        multipart = self._read(
            [path for path, entry in entries_by_path.items() if entry.is_folder],
            "binaryFile",
            in_pieces=True,
        )
        # Spark's readers skip empty files, but an empty publication still counts as landed.
        empty_files = [
            (0, entry.name, b"")
            for path, entry in entries_by_path.items()
            if not get_size_bytes(self.spark, path)
        ]
        all_pieces = single_part.unionByName(multipart).unionByName(
            create_local_dataframe(self.spark, empty_files, _CONTENTS_SCHEMA)
        )
        return all_pieces.join(self._times(entries_by_path), "file_name")

    def _read(
        self, paths: list[str], file_format: str, in_pieces: bool = False
    ) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], _CONTENTS_SCHEMA)
        piece_id = F.col("_metadata.file_block_start")
        file_name = F.col("_metadata.file_name")
        if in_pieces:
            piece_id = file_name.try_cast("bigint")
            file_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        files = self.spark.read.format(file_format).load(
            [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path) for path in paths]
        )
        return files.select(
            piece_id.alias("piece_id"),
            F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))).alias(
                "file_name"
            ),
            F.col("value" if file_format == "text" else "content")
            .cast("binary")
            .alias("content"),
        ).filter(F.isnotnull("piece_id"))


def open_landing(spark: SparkSession, path: str) -> Landing:
    """Open the landing zone at ``path``: a `TableLanding` if it has a listings table, else a `FolderLanding`."""
    if exists(spark, f"{path}/listings.parquet"):
        return TableLanding(spark, path)
    if any(
        exists(spark, f"{path}/{folder}")
        for folder in (*listings.FILE_NAME_FORMATS, listings.RATE_FOLDER)
    ):
        return FolderLanding(spark, path)
    raise FileNotFoundError(
        f"{path} holds neither a listings table nor any of the publishers' folders."
    )
