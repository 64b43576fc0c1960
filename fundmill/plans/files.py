"""Jobs that inspect publisher listings and landed files without modifying a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.market import Market
from fundmill.operators import catalog, price_history, price_lines, register
from fundmill.scratch import write_results, materialize, new_scratch_path, staged
from fundmill.session import run_concurrently
from fundmill.sources import pieces
from fundmill.sources.landing import PRICE_FILES
from fundmill.sources.listings import explode_page_entries
from fundmill.sources.pieces import PRICE_FIELDS, REGISTER_FIELDS, Publication
from fundmill.sources.stored_table import (
    StoredTable,
    partition_by_month,
    single_partition,
)
from fundmill.sources.tables import create_local_dataframe
from fundmill.sources.warehouse import REJECTED_LINES_SCHEMA

_MERGED_SNAPSHOTS_SCHEMA = (
    "file_name string, published_at timestamp_ntz, n_pieces bigint"
)


def listing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry in the saved directory listings, with its file format and path."""
    listings = Market(spark, data_dir).table("listings")
    latest_listings = listings.groupBy("folder").agg(
        F.max("listing_id").alias("listing_id"), F.lit(True).alias("is_current")
    )
    return (
        catalog.with_location(explode_page_entries(listings))
        .join(latest_listings, ["listing_id", "folder"], "left")
        .fillna(False, "is_current")
        .select(
            "listing_id",
            "pos",
            "folder",
            "file_name",
            "url_date",
            "file_format",
            "path",
            "is_current",
        )
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the refresh: report each listed file's status (new, restated or current) and landed piece count."""
    market = Market(spark, data_dir)
    landing = market.landing
    manifest = market.loaded_files
    return catalog.get_file_status(
        landing.catalog(), manifest, landing.pieces(PRICE_FILES), landing.rate_files()
    )


def _quarantine_unreadable(
    scan: DataFrame, output_dir: str | None, *lineage_cols: str
) -> DataFrame:
    """Write the list of a scan's unreadable pieces and return the parsed prices with ``lineage_cols``."""
    materialized = materialize(scan.drop("line"))
    write_results(
        output_dir or new_scratch_path(scan.sparkSession, "scan"),
        unreadable_pieces=pieces.get_unreadable_pieces(materialized),
    )
    return pieces.get_readable_lines(materialized).select(
        *lineage_cols, "cnpj", "ref_date", "quota"
    )


def price_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all landed price CSVs into typed rows, regardless of layout, and quarantine unreadable pieces."""
    scan = pieces.scan_csv_pieces(
        Market(spark, data_dir).table("price_files"), PRICE_FIELDS
    )
    return _quarantine_unreadable(scan, output_dir, "piece_id", "line_no", "file_name")


def price_zip_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every member of the landed archives into typed rows and quarantine unreadable pieces."""
    scan = pieces.scan_archive_pieces(
        Market(spark, data_dir).table("price_files"), PRICE_FIELDS
    )
    return _quarantine_unreadable(
        scan,
        output_dir,
        "piece_id",
        "member_pos",
        "line_no",
        "file_name",
        "member_name",
    )


def price_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every line of each price publication, summarize the results and quarantine rejected lines."""
    price_files = Market(spark, data_dir).table("price_files")
    with staged(pieces.scan_pieces(price_files, PRICE_FIELDS)) as scan:
        validated = price_lines.validate_lines(scan, Market(spark, data_dir).register)
        return write_results(
            output_dir or new_scratch_path(spark, "validation"),
            summary=price_lines.summarize_validation(price_files, validated),
            rejected_lines=pieces.get_readable_lines(validated).filter(
                F.isnotnull("reason")
            ),
            unreadable_pieces=pieces.get_unreadable_pieces(scan),
        )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices added, removed or changed each time a file was republished."""
    return price_lines.find_restatements(Market(spark, data_dir).table("price_files"))


def point_in_time_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the versioned price history and compute point-in-time and current fund returns for each request."""
    market = Market(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "history")
    history = StoredTable(
        spark,
        f"{output_dir}/price_history",
        price_history.PRICE_HISTORY_SCHEMA,
        [partition_by_month()],
        sort_by=price_lines.PRICE_KEY,
    )
    rejected = StoredTable(
        spark, f"{output_dir}/quarantine/history_lines", REJECTED_LINES_SCHEMA
    )
    with staged(
        price_lines.with_parse_errors(
            pieces.scan_pieces(market.table("price_files"), PRICE_FIELDS)
        )
    ) as scan:
        run_concurrently(
            spark,
            lambda: history.overwrite(
                price_history.build_price_versions(
                    scan.filter(F.isnull("reason")), market.register
                )
            ),
            lambda: rejected.overwrite(scan.filter(F.isnotnull("reason"))),
        )
    return price_history.compute_point_in_time_returns(
        market.table("report_requests"), history.read(), market.register
    )


def register_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed register snapshots into typed rows, regardless of layout."""
    scan = pieces.scan_pieces(
        Market(spark, data_dir).table("register_files"), REGISTER_FIELDS
    )
    return pieces.get_readable_lines(scan).drop("line", "member_name")


def register_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each eligibility rule, and the lines remaining, per register snapshot."""
    return register.eligibility_funnel(materialize(register_lines(spark, data_dir)))


def register_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each fund's name, class and fee history, starting at the first new or changed snapshot."""
    output_dir = output_dir or new_scratch_path(spark, "history")
    history = StoredTable(
        spark,
        f"{output_dir}/register_history",
        register.REGISTER_HISTORY_SCHEMA,
        [single_partition()],
    )
    merged_snapshots = StoredTable(
        spark, f"{output_dir}/merged_snapshots", _MERGED_SNAPSHOTS_SCHEMA
    )

    register_files = Market(spark, data_dir).table("register_files")
    latest_published_at = F.max("published_at").alias("published_at")
    snapshots = register_files.groupBy("file_name").agg(
        latest_published_at, F.count("*").alias("n_pieces")
    )
    # A changed snapshot invalidates the history from its date onward. There is at most one snapshot per day.
    first_changed = (
        snapshots.subtract(merged_snapshots.read()).agg(F.min("file_name")).scalar()
    )
    pending = sorted(snapshots.filter(F.col("file_name") >= first_changed).collect())
    if pending:
        publications = [Publication(row.file_name, row.published_at) for row in pending]
        lines = pieces.scan_pieces(
            pieces.filter_by_publications(register_files, publications), REGISTER_FIELDS
        )
        history.replace_all(
            register.merge_snapshots(
                history.read(), lines, [row.file_name for row in pending]
            )
        )
        merged_snapshots.append(
            create_local_dataframe(spark, pending, _MERGED_SNAPSHOTS_SCHEMA)
        )
    return history.read()
