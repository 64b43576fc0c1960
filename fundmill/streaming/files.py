"""Streaming feeds for published files. Merges keep a min or max row, so they are idempotent and order-independent."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmill.functions.dates import month_key
from fundmill.operators.keep_last import deduplicate_keep_last
from fundmill.operators.price_lines import PRICE_KEY, with_parse_errors
from fundmill.operators.register import ineligibility_reason, filter_registered
from fundmill.operators.returns import with_rate_factor
from fundmill.scratch import staged
from fundmill.session import run_concurrently
from fundmill.sources.pieces import (
    FILE_ORDER_COLUMNS,
    PRICE_FIELDS,
    PUBLICATION_KEY,
    REGISTER_FIELDS,
    scan_pieces,
)
from fundmill.sources.rate_files import REJECTED_RATE_FILES_SCHEMA, scan_rate_files
from fundmill.sources.stored_table import single_partition
from fundmill.sources.warehouse import REJECTED_LINES_SCHEMA
from fundmill.streaming.feed import Feed, append_once, by_batch

_LINEAGE_SCHEMA = "file_name string, published_at timestamp_ntz, piece_id bigint, member_pos int, line_no bigint"
_PRICES_SCHEMA = f"cnpj string, ref_date date, quota double, {_LINEAGE_SCHEMA}"
_STATUS_SCHEMA = f"cnpj string, first_file string, denom_social string, sit string, eligible boolean, {_LINEAGE_SCHEMA}"
_RATE_INDEX_SCHEMA = "ref_date date, file_name string, d_factor double, nav double"


class PriceFileFeed(Feed):
    """Ingests price file pieces, keeping the latest publication for each month.

    Stored rows include line-level lineage, so pieces of one publication can be merged across batches.
    """

    def __init__(self, spark: SparkSession, output_dir: str, register: DataFrame):
        super().__init__(spark, output_dir)
        self.register = register
        self.prices = self._log(
            "monthly_prices",
            _PRICES_SCHEMA,
            _keep_latest_publication_per_month,
            sort_by=PRICE_KEY,
        )
        self.rejected = self._table("quarantine", REJECTED_LINES_SCHEMA, by_batch())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with staged(with_parse_errors(scan_pieces(batch, PRICE_FIELDS))) as scan:
            new_prices = filter_registered(
                scan.filter(F.isnull("reason")), self.register
            )
            run_concurrently(
                self.spark,
                lambda: self.prices.add(new_prices, batch_id),
                lambda: append_once(
                    self.rejected, scan.filter(F.isnotnull("reason")), batch_id
                ),
            )

    def result(self) -> DataFrame:
        return self.prices.read().select(
            *PRICE_KEY, "quota", F.col("file_name").alias("source_file"), "published_at"
        )


def _keep_latest_publication_per_month(lines: DataFrame) -> DataFrame:
    """Return the last line per fund and date from each month's latest publication."""
    lines_with_month = lines.withColumn("ym", month_key())
    # The aggregate has one row per month, so it is small enough to broadcast.
    max_publication = F.max(F.struct("published_at", "file_name")).alias("source")
    latest_publications = (
        lines_with_month.groupBy("ym").agg(max_publication).select("ym", "source.*")
    )
    latest_lines = lines_with_month.join(
        F.broadcast(latest_publications), latest_publications.columns, "left_semi"
    )
    return deduplicate_keep_last(
        latest_lines,
        [*PRICE_KEY, *PUBLICATION_KEY],
        FILE_ORDER_COLUMNS,
        ["quota", *FILE_ORDER_COLUMNS],
    )


class FundStatusFeed(Feed):
    """Maintains the latest name and status of every fund seen in any register snapshot."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.status = self._log(
            "fund_status", _STATUS_SCHEMA, _aggregate_fund_status, sort_by=["cnpj"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = (
            scan_pieces(batch, REGISTER_FIELDS)
            .filter(F.isnotnull("cnpj"))
            .withColumns(
                {
                    "first_file": F.col("file_name"),
                    "eligible": ineligibility_reason().isNull(),
                }
            )
        )
        self.status.add(lines, batch_id)

    def result(self) -> DataFrame:
        last_file = F.col("file_name").alias("last_file")
        return self.status.read().select(
            "cnpj", "first_file", last_file, "denom_social", "sit", "eligible"
        )


def _aggregate_fund_status(lines: DataFrame) -> DataFrame:
    """Return each fund's first file and its last line, ordered by file name, publication time and position in file."""
    last_line = F.max(
        F.struct(
            *PUBLICATION_KEY, *FILE_ORDER_COLUMNS, "denom_social", "sit", "eligible"
        )
    )
    funds = lines.groupBy("cnpj").agg(
        F.min("first_file").alias("first_file"), last_line.alias("last_line")
    )
    return funds.select("cnpj", "first_file", "last_line.*")


class RateIndexFeed(Feed):
    """Maintains the compounded rate index. A late-arriving file restates all subsequent dates."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.index = self._table("rate_index", _RATE_INDEX_SCHEMA, single_partition())
        self.rejected = self._table(
            "quarantine", REJECTED_RATE_FILES_SCHEMA, by_batch()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_rate_factor(scan_rate_files(stream))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_rates = batch.filter(F.isnull("reason")).select(
            "ref_date", "file_name", "d_factor"
        )

        def recompute_index(existing_index: DataFrame) -> DataFrame:
            daily_factors = (
                existing_index.drop("nav")
                .unionByName(new_rates)
                .groupBy("ref_date")
                .agg(
                    F.min("file_name").alias("file_name"),
                    F.min_by("d_factor", "file_name").alias("d_factor"),
                )
            )
            # An unpartitioned window is safe here: there is only one row per business day.
            return daily_factors.withColumn(
                "nav", F.product("d_factor").over(Window.orderBy("ref_date"))
            )

        run_concurrently(
            self.spark,
            lambda: self.index.merge(new_rates, recompute_index, f"batch-{batch_id}"),
            lambda: append_once(
                self.rejected, batch.filter(F.isnotnull("reason")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.index.read().drop("file_name")
