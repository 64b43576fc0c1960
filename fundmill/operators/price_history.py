"""Versioned price history and point-in-time returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import month_key
from fundmill.functions.finance import finite_or_null, is_valid_price
from fundmill.operators.keep_last import deduplicate_keep_last
from fundmill.operators.price_lines import PRICE_KEY
from fundmill.operators.register import filter_registered
from fundmill.operators.requests import FUND_LOOKBACK_DAYS, with_defaults
from fundmill.operators.skew import fan_out_join
from fundmill.sources.pieces import FILE_ORDER_COLUMNS, PUBLICATION_KEY

PRICE_HISTORY_SCHEMA = "cnpj string, ref_date date, quota double, source_file string, known_from timestamp_ntz, known_until timestamp_ntz"


def build_price_versions(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Build price versions for registered funds, each valid from ``known_from`` until ``known_until``.

    A version is valid from its publication until the next one covering the same month. A publication
    overwrites every month it has prices for, so any price it omits is treated as deleted. Ties on
    publication time are resolved by keeping only the greatest file name.
    """
    registered_lines = filter_registered(lines, register).withColumn("ym", month_key())
    month_versions = (
        registered_lines.groupBy("ym", "published_at")
        .agg(F.max("file_name").alias("file_name"))
        .withColumn(
            "known_until",
            F.lead("published_at").over(
                Window.partitionBy("ym").orderBy("published_at")
            ),
        )
    )
    prices = deduplicate_keep_last(
        registered_lines,
        [*PRICE_KEY, "ym", *PUBLICATION_KEY],
        FILE_ORDER_COLUMNS,
        ["quota"],
    )
    # Safe to broadcast: one row per month and publication, regardless of the number of funds.
    versioned_prices = prices.join(
        F.broadcast(month_versions), ["ym", *PUBLICATION_KEY]
    )
    return versioned_prices.withColumnsRenamed(
        {"file_name": "source_file", "published_at": "known_from"}
    )


def _window_return_aggregates(prefix: str, version_filter: Column) -> list[Column]:
    """Build a window's observation count and total return aggregates over versions matching ``version_filter``.

    Daily returns telescope, so total growth is the window's last valid price divided by the last valid
    lookback price, falling back to the window's first valid price.
    """
    in_window = F.col("ref_date") >= F.col("start_date")
    window_date, lookback_date = (
        F.when(version_filter & is_valid_price() & in_period, F.col("ref_date"))
        for in_period in (in_window, ~in_window)
    )
    base_price = F.coalesce(
        F.max_by("quota", lookback_date), F.min_by("quota", window_date)
    )
    growth = F.coalesce(F.max_by("quota", window_date) / base_price, F.lit(1.0))
    n_obs = F.count_if(version_filter & in_window)
    return [
        n_obs.alias(f"{prefix}_obs"),
        F.when(n_obs > 0, finite_or_null((growth - 1) * 100)).alias(f"{prefix}_pct"),
    ]


def compute_point_in_time_returns(
    requests: DataFrame, history: DataFrame, register: DataFrame
) -> DataFrame:
    """Compute each requested, registered fund's window return as of ``requested_at`` and from the latest data."""
    requested_funds = with_defaults(requests).select(
        "request_id",
        "requested_at",
        "start_date",
        "end_date",
        F.explode(F.array_distinct("fund_ids")).alias("cnpj"),
    )
    members = filter_registered(requested_funds, register)
    is_latest = F.isnull("known_until")
    requested_at = F.col("requested_at")
    was_known = (F.col("known_from") <= requested_at) & (
        is_latest | (requested_at < F.col("known_until"))
    )
    metrics = (
        fan_out_join(members, history, ["cnpj"], salt="request_id")
        .filter(
            F.col("ref_date").between(
                F.date_sub("start_date", FUND_LOOKBACK_DAYS), F.col("end_date")
            )
        )
        .groupBy("request_id", "cnpj")
        .agg(
            *_window_return_aggregates("known", was_known),
            *_window_return_aggregates("latest", is_latest),
        )
    )
    member_metrics = members.select("request_id", "cnpj").join(
        metrics, ["request_id", "cnpj"], "left"
    )
    return member_metrics.fillna(0, ["known_obs", "latest_obs"])
