"""Compare the catalog with the manifest to determine which published files to load."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.sources.listings import (
    ARCHIVE_FOLDER,
    FILE_NAME_FORMATS,
    PRICE_FOLDERS,
    RATE_FOLDER,
    REGISTER_FOLDER,
)
from fundmill.sources.pieces import Publication

# Sentinel manifest date for files that were never loaded, and for rate files, which are never restated.
NEVER_LOADED_DATE = date(1900, 1, 1)


def with_location(catalog: DataFrame) -> DataFrame:
    """Add each entry's ``file_format`` and its ``path`` relative to the publisher's root."""
    _, archive_name_length = FILE_NAME_FORMATS[ARCHIVE_FOLDER]
    file_format = (
        F.when(F.col("folder") == RATE_FOLDER, "txt")
        .when(F.length("file_name") == archive_name_length, "zip")
        .otherwise("csv")
    )
    return catalog.withColumns(
        {"file_format": file_format, "path": F.concat_ws("/", "folder", "file_name")}
    )


def get_folder_entries(catalog: DataFrame, folders: list[str]) -> DataFrame:
    """Return the entries in ``folders``, keeping duplicates. ``source_rank`` and ``pos`` define their order."""
    source_rank = F.array_position(F.lit(folders), F.col("folder"))
    return catalog.filter(F.col("folder").isin(folders)).withColumn(
        "source_rank", source_rank
    )


def get_latest_snapshot(catalog: DataFrame) -> DataFrame:
    """Return the register entry with the latest timestamp, regardless of name. Ties go to the first listed."""
    return (
        get_folder_entries(catalog, [REGISTER_FOLDER])
        .orderBy(F.desc("url_date"), "pos")
        .limit(1)
    )


def get_price_entries(catalog: DataFrame) -> DataFrame:
    """Return the price file entries, with yearly archives ranked before monthly files."""
    return get_folder_entries(catalog, PRICE_FOLDERS)


def _is_newer() -> Column:
    """Check whether an entry was published after its manifest date.

    The manifest stores dates, not timestamps, so a file republished on the same day is not detected.
    """
    return F.to_date("url_date") > F.coalesce("last_modified", F.lit(NEVER_LOADED_DATE))


def find_changed_files(entries: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the entries that are new or were published after their manifest date."""
    return entries.join(manifest, "file_name", "left").filter(_is_newer())


def find_new_rate_files(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the names of listed rate files that have never been loaded."""
    listed_files = (
        catalog.filter(F.col("folder") == RATE_FOLDER).select("file_name").distinct()
    )
    return listed_files.join(manifest, "file_name", "left_anti")


def get_landed_publications(entries: DataFrame, pieces: DataFrame) -> list[Publication]:
    """Return the distinct entries matching a landed file's name and timestamp, ordered by last occurrence.

    The collected result is bounded by the number of files on a listing page, not by their contents.
    """
    landed_files = pieces.select(
        "file_name", F.col("published_at").alias("url_date")
    ).distinct()
    matched = entries.join(landed_files, ["file_name", "url_date"]).select(
        "source_rank", "pos", "file_name", "url_date"
    )
    deduplicated = dict.fromkeys(
        Publication(name, time)
        for *_, name, time in sorted(matched.collect(), reverse=True)
    )
    return list(reversed(deduplicated))


def get_file_status(
    catalog: DataFrame,
    manifest: DataFrame,
    price_files: DataFrame,
    rate_files: DataFrame,
) -> DataFrame:
    """Label each listed price and rate file 'new', 'restated' or 'current', and count its landed pieces."""
    is_rate = F.col("folder") == RATE_FOLDER
    listed_files = (
        catalog.filter(is_rate | F.col("folder").isin(PRICE_FOLDERS))
        .groupBy("folder", "file_name")
        .agg(F.max_by("url_date", "pos").alias("url_date"))
    )
    landed_counts = (
        price_files.select("file_name", "published_at")
        .unionByName(rate_files.select("file_name"), allowMissingColumns=True)
        .groupBy(F.col("file_name").alias("landed_name"), "published_at")
        .count()
    )
    # Use null-safe equality because rate files have no timestamp on either side.
    join_condition = (F.col("file_name") == F.col("landed_name")) & F.col(
        "url_date"
    ).eqNullSafe(F.col("published_at"))
    status = (
        F.when(F.isnull("last_modified"), "new")
        .when(_is_newer(), "restated")
        .otherwise("current")
    )
    return (
        listed_files.join(manifest, "file_name", "left")
        .join(landed_counts, join_condition, "left")
        .withColumns({"status": status, "n_pieces": F.coalesce("count", F.lit(0))})
        .select(
            "folder", "file_name", "url_date", "last_modified", "status", "n_pieces"
        )
    )
