"""Parses the rate publisher's files, each of which contains one day's rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.functions.formats import parse_compact_date
from fundmill.sources.listings import RATE_SUFFIX

REJECTED_RATE_FILES_SCHEMA = "file_name string, content string, reason string"


def scan_rate_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``ref_date`` and ``cdi``, and add a rejection ``reason`` (null if valid).

    The file name starts with the date, and the first line is the rate in basis points.
    """
    file_name = F.col("file_name")
    rate_digits = F.regexp_extract(
        F.substring_index("content", "\n", 1), r"(?U)\A\s*([0-9]{1,9})\s*\z", 1
    )
    parsed = files.select(
        "file_name",
        "content",
        F.when(file_name.endswith(RATE_SUFFIX), parse_compact_date(file_name)).alias(
            "ref_date"
        ),
        (rate_digits.try_cast("int") / 100).alias("cdi"),
    )
    reason = F.when(F.isnull("ref_date"), "bad_name").when(F.isnull("cdi"), "bad_rate")
    return parsed.withColumn("reason", reason)
