"""Validation, deduplication and change detection for parsed price file lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import month_key
from fundmill.operators.keep_last import deduplicate_keep_last, mark_superseded
from fundmill.operators.register import filter_registered
from fundmill.scratch import materialize
from fundmill.sources.pieces import (
    FILE_ORDER_COLUMNS,
    PRICE_FIELDS,
    PUBLICATION_KEY,
    UNREADABLE,
    scan_pieces,
)
from fundmill.sources.tables import create_local_dataframe

PRICE_KEY = ["cnpj", "ref_date"]
# Reasons for rejecting a line, in evaluation order.
LINE_REJECTION_REASONS = ("no_id", "bad_date", "unregistered", "superseded")


def _parse_error_reason() -> Column:
    return (
        F.when(F.isnull("line_no"), UNREADABLE)
        .when(F.isnull("cnpj"), "no_id")
        .when(F.isnull("ref_date"), "bad_date")
    )


def with_parse_errors(scan_df: DataFrame) -> DataFrame:
    """Add a parse error ``reason``, retaining the raw ``line`` only for rows that failed to parse."""
    return scan_df.withColumn("reason", _parse_error_reason()).withColumn(
        "line", F.when(F.isnotnull("reason"), F.col("line"))
    )


def month_sources(
    lines: DataFrame, register: DataFrame, priority_cols: Sequence[str]
) -> DataFrame:
    """Select each month's (``ym``) source: the greatest ``priority_cols`` among lines of registered funds.

    The result has one row per month and is collected eagerly, so reusing it triggers no recomputation.
    """
    fund_months = lines.select(
        "cnpj", month_key().alias("ym"), *priority_cols
    ).distinct()
    sources = (
        filter_registered(fund_months, register)
        .groupBy("ym")
        .agg(F.max(F.struct(*priority_cols)).alias("source"))
        .select("ym", "source.*")
    )
    return create_local_dataframe(lines.sparkSession, sources.collect(), sources.schema)


def resolve_month_prices(
    lines: DataFrame, register: DataFrame, sources: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` of the last line per registered fund and day from the selected `month_sources`."""
    source_lines = lines.withColumn("ym", month_key()).join(
        F.broadcast(sources), sources.columns, "left_semi"
    )
    return filter_registered(
        deduplicate_keep_last(
            source_lines, [*PRICE_KEY, *PUBLICATION_KEY], FILE_ORDER_COLUMNS, value_cols
        ),
        register,
    )


def resolve_fund_histories(lines: DataFrame, funds: DataFrame) -> DataFrame:
    """Return prices for ``funds``, taking each fund-month from the most recently loaded file containing it."""
    deduplicated_df = deduplicate_keep_last(
        lines.dropna(subset=PRICE_KEY),
        [*PRICE_KEY, "load_order", "file_name"],
        FILE_ORDER_COLUMNS,
        ["quota"],
    )
    last_loaded = F.max("load_order").over(Window.partitionBy("cnpj", month_key()))
    return (
        filter_registered(deduplicated_df, funds)
        .withColumn("last_loaded", last_loaded)
        .filter("load_order = last_loaded")
        .select(*PRICE_KEY, "quota", F.col("file_name").alias("source_file"))
    )


def validate_lines(scan_df: DataFrame, register: DataFrame) -> DataFrame:
    """Add the first applicable rejection ``reason`` to each scanned row, or null if it is accepted."""
    parsed_df = scan_df.withColumn("reason", _parse_error_reason())
    # Lines with a null id or date bypass the joins, where null keys would skew into a single task.
    validated_df = (
        parsed_df.filter(F.isnull("reason"))
        .join(register.select("cnpj", F.lit(True).alias("registered")), "cnpj", "left")
        .withColumn("reason", F.when(F.isnull("registered"), "unregistered"))
        .drop("registered")
        .transform(
            mark_superseded,
            [*PRICE_KEY, *PUBLICATION_KEY],
            FILE_ORDER_COLUMNS,
            "reason",
        )
    )
    return validated_df.unionByName(parsed_df.filter(F.isnotnull("reason")))


def summarize_validation(pieces: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count each publication's pieces, and its lines by `validate_lines` outcome."""
    reason = F.col("reason")
    is_accepted = F.isnotnull("line_no") & reason.isNull()
    line_counts = {
        "n_lines": F.count("line_no"),
        **{f"n_{name}": F.count_if(reason == name) for name in LINE_REJECTION_REASONS},
        "n_kept": F.count_if(is_accepted),
        "n_bad_quota": F.count_if(
            is_accepted & (F.isnull("quota") | (F.col("quota") <= 0))
        ),
    }
    piece_key = [*PUBLICATION_KEY, "piece_id"]
    piece_counts = (
        validated_df.unionByName(pieces.select(*piece_key), allowMissingColumns=True)
        .groupBy(*piece_key)
        .agg(
            F.bool_or(reason == UNREADABLE).alias("unreadable"),
            *(count.alias(name) for name, count in line_counts.items()),
        )
    )
    return piece_counts.groupBy(*PUBLICATION_KEY).agg(
        F.count("*").alias("n_pieces"),
        F.count_if("unreadable").alias("n_unreadable"),
        *(F.sum(name).alias(name) for name in line_counts),
    )


def find_restatements(pieces: DataFrame) -> DataFrame:
    """Find prices added, removed or changed between consecutive publications of each file.

    Each line appears in at most two comparisons: as the new side for its own publication and as the
    old side for the next. A single aggregation then deduplicates and aligns both sides.
    Files published only once are not parsed.
    """
    version_window = Window.partitionBy("file_name").orderBy("published_at")
    republished_files = materialize(
        pieces.select(*PUBLICATION_KEY)
        .distinct()
        .withColumn(
            "new_in",
            F.when(F.row_number().over(version_window) > 1, F.col("published_at")),
        )
        .withColumn("old_in", F.lead("published_at").over(version_window))
        .dropna(how="all", subset=["new_in", "old_in"])
    )
    lines = scan_pieces(
        pieces.join(republished_files, PUBLICATION_KEY), PRICE_FIELDS
    ).dropna(subset=PRICE_KEY)
    comparison_df = (
        lines.drop("published_at")
        .select(
            "*",
            F.posexplode(F.array("old_in", "new_in")).alias("is_new", "published_at"),
        )
        .filter(F.isnotnull("published_at"))
    )

    def last_quota(is_new: int) -> Column:
        return F.max_by(
            "quota", F.when(F.col("is_new") == is_new, F.struct(*FILE_ORDER_COLUMNS))
        )

    change_type = (
        F.when(F.min("is_new") == 1, "added")
        .when(F.max("is_new") == 0, "removed")
        .when(~last_quota(0).eqNullSafe(last_quota(1)), "changed")
    )
    return (
        comparison_df.groupBy(*PRICE_KEY, *PUBLICATION_KEY)
        .agg(
            change_type.alias("change_type"),
            last_quota(0).alias("old_quota"),
            last_quota(1).alias("new_quota"),
        )
        .filter(F.isnotnull("change_type"))
        .select(*PUBLICATION_KEY, *PRICE_KEY, "change_type", "old_quota", "new_quota")
    )
