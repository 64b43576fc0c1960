"""Fund register operations: snapshot cleaning, version history and lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmill.functions.finance import BENCHMARK_IDS
from fundmill.functions.names import first_word
from fundmill.operators.keep_last import deduplicate_keep_last, mark_superseded
from fundmill.sources.pieces import FILE_ORDER_COLUMNS, PUBLICATION_KEY

# Exact values the publisher uses for operating and open-ended funds.
OPERATING = "EM FUNCIONAMENTO NORMAL"
OPEN_ENDED = "Aberto"

# Default class used in reports for funds without one.
UNCLASSIFIED = "unclassified"

FEE_COLUMNS = ["taxa_perfm", "taxa_adm"]
ATTRIBUTE_COLUMNS = ["denom_social", "classe", "rentab_fundo", *FEE_COLUMNS]
REGISTER_HISTORY_SCHEMA = (
    "cnpj string, version int, from_file string, until_file string, "
    "denom_social string, classe string, rentab_fundo string, taxa_perfm double, taxa_adm double"
)


def ineligibility_reason() -> Column:
    """Return the first eligibility rule a snapshot line fails, or null if none. Null net assets are allowed."""
    return (
        F.when(F.isnull("cnpj"), "no_id")
        .when(~F.col("sit").eqNullSafe(OPERATING), "inactive")
        .when(~F.col("condom").eqNullSafe(OPEN_ENDED), "not_open")
        .when(F.col("vl_patrim_liq") == 0, "no_assets")
    )


def filter_eligible_lines(lines: DataFrame) -> DataFrame:
    """Filter snapshot lines to investable funds."""
    return lines.filter(ineligibility_reason().isNull())


def with_default_fees(funds: DataFrame) -> DataFrame:
    """Fill undisclosed fees with 0."""
    return funds.fillna(0.0, FEE_COLUMNS)


def clean_register(lines: DataFrame, snapshot_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the last eligible line per fund and ``snapshot_cols``, even if a later line is ineligible."""
    return with_default_fees(
        deduplicate_keep_last(
            filter_eligible_lines(lines),
            [*snapshot_cols, "cnpj"],
            FILE_ORDER_COLUMNS,
            ATTRIBUTE_COLUMNS,
        )
    )


def eligibility_funnel(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, fund counts and net assets by publication and `clean_register` outcome."""
    validated_df = lines.withColumn("outcome", ineligibility_reason())
    return (
        mark_superseded(
            validated_df, [*PUBLICATION_KEY, "cnpj"], FILE_ORDER_COLUMNS, "outcome"
        )
        .fillna("kept", "outcome")
        .groupBy(*PUBLICATION_KEY, "outcome")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("cnpj").alias("n_funds"),
            F.sum("vl_patrim_liq").alias("net_assets"),
        )
    )


def merge_snapshots(
    history: DataFrame, lines: DataFrame, file_names: Sequence[str]
) -> DataFrame:
    """Merge new snapshots, listed in order in ``file_names``, into the SCD Type 2 fund history.

    Stored versions and snapshot rows are both treated as intervals between files, and adjacent intervals
    with equal attributes are merged. Existing history from the first of these files onward is discarded
    beforehand, which makes the merge idempotent.
    """
    first_file = F.lit(file_names[0])
    existing_intervals = history.filter(F.col("from_file") < first_file).select(
        "cnpj",
        "from_file",
        F.least("until_file", first_file).alias("until_file"),
        *ATTRIBUTE_COLUMNS,
    )
    files = F.lit(list(file_names))
    new_intervals = clean_register(lines, ["file_name"]).select(
        "cnpj",
        F.col("file_name").alias("from_file"),
        F.get(files, F.array_position(files, F.col("file_name")).cast("int")).alias(
            "until_file"
        ),
        *ATTRIBUTE_COLUMNS,
    )

    fund_window = Window.partitionBy("cnpj").orderBy("from_file")
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    is_same_version = (F.lag("until_file").over(fund_window) == F.col("from_file")) & (
        F.lag(attributes).over(fund_window) == attributes
    )
    return (
        existing_intervals.unionByName(new_intervals)
        .withColumn("starts", F.when(is_same_version, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(fund_window).cast("int"))
        .groupBy("cnpj", "version", *ATTRIBUTE_COLUMNS)
        .agg(
            F.min("from_file").alias("from_file"),
            F.max_by("until_file", "from_file").alias("until_file"),
        )
        .select("cnpj", "version", "from_file", "until_file", *ATTRIBUTE_COLUMNS)
    )


def filter_registered(df: DataFrame, register: DataFrame) -> DataFrame:
    """Filter to registered funds. The register grows with the market, so the join strategy is left to Spark."""
    return df.join(register, "cnpj", "left_semi")


def classified_funds(register: DataFrame) -> DataFrame:
    """Return registered funds with a non-null class."""
    return register.filter(F.isnotnull("classe"))


def fund_families(register: DataFrame) -> DataFrame:
    """Map each named fund to its ``family``: the first word of its name, in upper case."""
    return register.select(
        "cnpj", F.upper(first_word("denom_social")).alias("family")
    ).dropna()


def with_names(
    df: DataFrame, register: DataFrame, join_key: str = "series_id"
) -> DataFrame:
    """Add each fund's name (``denom_social``), or null if it is not registered."""
    return df.join(
        register.select(F.col("cnpj").alias(join_key), "denom_social"), join_key, "left"
    )


def with_labels(
    df: DataFrame, register: DataFrame, join_key: str = "series_id"
) -> DataFrame:
    """Add a short ``label``: a benchmark's id in upper case, or the first word of a fund's name."""
    label = F.when(F.col(join_key).isin(*BENCHMARK_IDS), F.upper(join_key)).otherwise(
        first_word("denom_social")
    )
    return (
        with_names(df, register, join_key)
        .withColumn("label", label)
        .drop("denom_social")
    )
