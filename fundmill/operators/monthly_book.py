"""A monthly returns table that can be updated incrementally, without rescanning the full price history.

Daily returns telescope: a month's return is its last valid price over the last one before that month.
Each month therefore stores its first and last price, and an update reads only months whose prices changed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import is_in_report_range, month_label, month_start
from fundmill.functions.finance import is_valid_price

MONTHLY_RETURNS_SCHEMA = "cnpj string, month date, n_obs bigint, first_price double, last_price double, return_pct double"
MONTHLY_RETURNS_KEY = ["cnpj", "month"]
# A change in a monthly return is material if it exceeds this many percentage points.
MATERIAL_CHANGE_PCT = 0.0001

_SUMMARY_COLUMNS = ["n_obs", "first_price", "last_price"]


def summarize_months(prices: DataFrame) -> DataFrame:
    """Compute the number of reported days and the first and last valid price per fund and month."""
    valid_price_date = F.when(is_valid_price(), F.col("ref_date"))
    return (
        prices.filter(is_in_report_range())
        .groupBy("cnpj", month_start().alias("month"))
        .agg(
            F.count("*").alias("n_obs"),
            F.min_by("quota", valid_price_date).alias("first_price"),
            F.max_by("quota", valid_price_date).alias("last_price"),
        )
    )


def with_monthly_return(summaries: DataFrame) -> DataFrame:
    """Add ``return_pct`` to monthly summaries, which must cover each fund's full history."""
    prior_months = (
        Window.partitionBy("cnpj")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base_price = F.coalesce(
        F.last("last_price", ignorenulls=True).over(prior_months), "first_price"
    )
    return_pct = F.coalesce((F.col("last_price") / base_price - 1) * 100, F.lit(0.0))
    return summaries.select(
        *MONTHLY_RETURNS_KEY, *_SUMMARY_COLUMNS, return_pct.alias("return_pct")
    )


def revisions(
    existing: DataFrame, unchanged_months: DataFrame, updated_months: DataFrame
) -> DataFrame:
    """Diff ``existing`` against the table rebuilt from ``unchanged_months`` and ``updated_months``.

    ``old`` and ``new`` hold the before and after values; ``old`` is null for an insert and ``new`` for a delete.
    """
    values = F.struct(*_SUMMARY_COLUMNS, "return_pct")
    rebuilt = with_monthly_return(
        unchanged_months.select(*updated_months.columns).unionByName(updated_months)
    )
    return (
        existing.select(*MONTHLY_RETURNS_KEY, values.alias("old"))
        .join(
            rebuilt.select(*MONTHLY_RETURNS_KEY, values.alias("new")),
            MONTHLY_RETURNS_KEY,
            "full",
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def apply_revisions(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from `revisions` to the monthly returns table."""
    upserts = changes.filter(F.isnotnull("new")).select(*MONTHLY_RETURNS_KEY, "new.*")
    return (
        existing.join(changes, MONTHLY_RETURNS_KEY, "left_anti")
        .select(*upserts.columns)
        .unionByName(upserts)
    )


def filter_material_changes(changes: DataFrame) -> DataFrame:
    """Filter `revisions` to inserts, deletes and material updates, with the ``action`` and old and new returns."""
    old_pct = F.col("old.return_pct")
    new_pct = F.col("new.return_pct")
    action = (
        F.when(old_pct.isNull(), "insert")
        .when(new_pct.isNull(), "delete")
        .when(F.abs(new_pct - old_pct) > MATERIAL_CHANGE_PCT, "update")
    )
    return changes.filter(action.isNotNull()).select(
        "cnpj",
        month_label("month").alias("period"),
        action.alias("action"),
        old_pct.alias("old_pct"),
        new_pct.alias("new_pct"),
    )
