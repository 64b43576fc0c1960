"""Parses the publishers' saved directory listings into a file catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.formats import parse_minute

REGISTER_FOLDER = "register"
ARCHIVE_FOLDER = "daily/HIST"
DAILY_FOLDER = "daily"
RATE_FOLDER = "rates"
# In load order, so that a monthly file replaces the same month from a yearly archive.
PRICE_FOLDERS = [ARCHIVE_FOLDER, DAILY_FOLDER]

# File name prefix and total name length for each folder with an HTML listing.
FILE_NAME_FORMATS = {
    REGISTER_FOLDER: ("inf_cadastral_fi_", 29),
    ARCHIVE_FOLDER: ("inf_diario_fi_", 22),
    DAILY_FOLDER: ("inf_diario_fi_", 24),
}
RATE_SUFFIX = ".txt"

_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm")


def file_name_glob(folder: str) -> str:
    """Return a glob pattern matching the file names published in a folder."""
    if folder == RATE_FOLDER:
        return f"*{RATE_SUFFIX}"
    prefix, length = FILE_NAME_FORMATS[folder]
    return prefix.ljust(length, "?")


def _entry_struct(file_name: Column, url_date: Column) -> Column:
    return F.struct(file_name.alias("file_name"), url_date.alias("url_date"))


def parse_html_entries(body: Column, prefix: Column, name_length: Column) -> Column:
    """Parse the rows of a page's first table that contain a file name followed by a timestamp."""
    table = F.regexp_extract(body, r"(?is)<table\b(.*?)(?:</table\s*>|\z)", 1)
    rows = F.regexp_extract_all(
        table, F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=</tr\s*>|<tr\b|\z)"), 1
    )
    row_texts = F.transform(rows, lambda row: F.regexp_replace(row, "<[^>]*>", ""))
    entries = F.transform(
        F.filter(row_texts, lambda text: text.startswith(prefix)),
        lambda text: _entry_struct(
            F.left(text, name_length),
            parse_minute(F.substring(text, name_length + 1, _TIMESTAMP_LENGTH)),
        ),
    )
    return F.filter(entries, lambda entry: entry["url_date"].isNotNull())


def parse_text_entries(body: Column) -> Column:
    """Parse rate file names from a plain-text listing. These entries have no timestamp."""
    file_names = F.filter(
        F.split(body, r"\s+"), lambda token: token.endswith(RATE_SUFFIX)
    )
    return F.transform(
        file_names, lambda name: _entry_struct(name, F.lit(None).cast("timestamp_ntz"))
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode each page's ``body`` into one row per entry: 1-based ``pos``, ``file_name`` and ``url_date``."""
    folder, body = F.col("folder"), F.col("body")

    def lookup_by_folder(values: tuple) -> Column:
        return F.try_element_at(
            F.map_from_arrays(F.lit(list(FILE_NAME_FORMATS)), F.lit(list(values))),
            folder,
        )

    prefixes, name_lengths = zip(*FILE_NAME_FORMATS.values(), strict=True)
    entries = F.when(folder == RATE_FOLDER, parse_text_entries(body)).otherwise(
        parse_html_entries(
            body, lookup_by_folder(prefixes), lookup_by_folder(name_lengths)
        )
    )
    passthrough_columns = [name for name in pages.columns if name != "body"]
    return pages.select(
        *passthrough_columns, F.posexplode(entries).alias("index", "entry")
    ).select(*passthrough_columns, (F.col("index") + 1).alias("pos"), "entry.*")


def get_latest_pages(listings: DataFrame) -> DataFrame:
    """Return the most recently saved page for each folder."""
    latest_first_window = Window.partitionBy("folder").orderBy(F.desc("listing_id"))
    return (
        listings.withColumn("age", F.row_number().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )
