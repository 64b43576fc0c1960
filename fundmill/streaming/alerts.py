"""Streaming drawdown alerts for funds whose price has fallen far below its peak."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fundmill.operators.returns import valid_prices
from fundmill.scratch import staged
from fundmill.session import repartition_for_compute
from fundmill.streaming.batch_log import newest_per
from fundmill.streaming.feed import Feed, append_once, by_batch

ALERT_THRESHOLD_RATIO = 0.9

_ALERTS_SCHEMA = "cnpj string, ref_date date, quota double, peak_date date, peak_quota double, drawdown_pct double"
_PEAK_STATE_SCHEMA = "cnpj string, memory array<struct<ref_date: date, quota: double>>, last_row_id bigint"
_OUT_OF_ORDER_MESSAGE = (
    "Row %s of fund %s arrived after its row %s was applied. Prices must arrive in row_id order; "
    "take the whole table as one batch into a new output folder."
)


class DrawdownAlertFeed(Feed):
    """Emits one alert per peak when a fund's price falls more than 10% below it.

    Each fund needs at most three rows of state: its peak, the alert for that peak, and its latest price.
    These are persisted and prepended to the fund's next batch with a null ``row_id``.

    Rows within a batch may be unordered, but a fund's batches must arrive in ``row_id`` order. Alerts are never
    retracted, so a ``row_id`` below that of the fund's latest price fails the batch before anything is written.

    Spark's keyed state would send all of a fund's duplicate rows to one task, so this feed deduplicates them first.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.peaks = self._log(
            "peaks", _PEAK_STATE_SCHEMA, newest_per("cnpj"), sort_by=["cnpj"]
        )
        self.alerts = self._table("alerts", _ALERTS_SCHEMA, by_batch())

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_prices(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy("cnpj", "ref_date").agg(
            F.min("row_id").alias("row_id"), F.min_by("quota", "row_id").alias("quota")
        )
        previous_state = self.peaks.around(batch, batch_id).select(
            "cnpj", "last_row_id", F.inline("memory")
        )
        combined = repartition_for_compute(
            previous_state.unionByName(deduplicated, allowMissingColumns=True), "cnpj"
        )
        prices = _with_alerts(_find_turning_points(_drop_late_rows(combined)))
        with staged(prices.filter("alerts OR still_matters")) as staged_df:
            append_once(
                self.alerts, staged_df.filter("alerts AND row_id IS NOT NULL"), batch_id
            )
            state_prices = F.collect_list(F.struct("ref_date", "quota")).alias("memory")
            last_row_id = F.max(F.coalesce("row_id", "last_row_id")).alias(
                "last_row_id"
            )
            self.peaks.add(
                staged_df.filter("still_matters")
                .groupBy("cnpj")
                .agg(state_prices, last_row_id),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _arrival_order_window() -> WindowSpec:
    """Return a per-fund window in arrival order. Accepted rows are also in date order, so all steps share one sort."""
    return Window.partitionBy("cnpj").orderBy("row_id", "ref_date")


def _drop_late_rows(prices: DataFrame) -> DataFrame:
    """Keep rows dated after all of the fund's earlier arrivals. Fail if a ``row_id`` is below ``last_row_id``."""
    prior_window = _arrival_order_window().rowsBetween(Window.unboundedPreceding, -1)
    with_high_water_marks = prices.withColumns(
        {
            "seen_until": F.max("ref_date").over(prior_window),
            "applied_until": F.max("last_row_id").over(prior_window),
        }
    )
    out_of_order_error = F.raise_error(
        F.format_string(_OUT_OF_ORDER_MESSAGE, "row_id", "cnpj", "applied_until")
    )
    has_newer_date = F.expr("seen_until IS NULL OR ref_date > seen_until")
    is_accepted = F.when(
        F.col("row_id") < F.col("applied_until"), out_of_order_error
    ).otherwise(has_newer_date)
    return with_high_water_marks.filter(is_accepted).drop("seen_until", "applied_until")


def _find_turning_points(prices: DataFrame) -> DataFrame:
    """Keep new peaks that end a rise, prices that cross below the alert threshold, and each fund's latest price."""
    window = _arrival_order_window()
    quota = F.col("quota")
    enriched_prices = prices.withColumns(
        {
            "earlier_peak": F.max(quota).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "previous": F.lag(quota).over(window),
            "next": F.lead(quota).over(window),
        }
    )
    threshold = ALERT_THRESHOLD_RATIO * F.col("earlier_peak")
    derived_columns = {
        "peak_quota": F.greatest(quota, "earlier_peak"),
        "sets_peak": F.coalesce(quota > F.col("earlier_peak"), F.lit(True)),
        "falls": F.coalesce(
            (quota < threshold) & (F.col("previous") >= threshold), F.lit(False)
        ),
        "is_latest": F.isnull("next"),
    }
    points = enriched_prices.withColumns(derived_columns).filter(
        "is_latest OR falls OR (sets_peak AND next <= quota)"
    )
    return points.drop("earlier_peak", "previous", "next")


def _with_alerts(points: DataFrame) -> DataFrame:
    """Add each turning point's peak and drawdown, plus flags to alert (``alerts``) and retain it (``still_matters``)."""
    running_window, prior_window, full_window = (
        _arrival_order_window().rowsBetween(Window.unboundedPreceding, end)
        for end in (0, -1, Window.unboundedFollowing)
    )
    peak_date, breach_date = (
        F.when(F.col(flag), F.col("ref_date")) for flag in ("sets_peak", "falls")
    )
    already_alerted = F.coalesce(
        F.max(breach_date).over(prior_window) > F.col("peak_date"), F.lit(False)
    )
    return (
        points.withColumns(
            {
                "peak_date": F.max(peak_date).over(running_window),
                "final_peak": F.max(peak_date).over(full_window),
            }
        )
        .withColumn("drawdown_pct", (1 - F.col("quota") / F.col("peak_quota")) * 100)
        .withColumn("alerts", F.col("falls") & ~already_alerted)
        .withColumn(
            "still_matters",
            F.expr("is_latest OR (peak_date = final_peak AND (sets_peak OR alerts))"),
        )
    )
