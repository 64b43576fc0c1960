"""Time-series risk metrics per fund. Each reuses the partitioning by fund from the returns calculation."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundmill.functions.finance import (
    TRADING_DAYS,
    annualized_volatility_pct,
    growth_pct,
    sharpe_ratio,
    zero_below,
)
from fundmill.operators.returns import preceding_window, date_window, cumulative_window

EWMA_DECAY = 0.94
ROLLING_FLAT_PCT = 1e-4
# One in this many observations falls in the tail, giving a 95% confidence level.
OBS_PER_TAIL_EVENT = 20

# The decay over this many rows is 1e-110: safe to invert without overflow, and well below rounding error.
_EWMA_BLOCK_SIZE = 4096


def _assign_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Split each fund's history into blocks of ``block_size`` rows, adding ``block`` and a zero-based ``offset``."""
    indexed_df = df.withColumn("index", F.row_number().over(date_window("cnpj")) - 1)
    return indexed_df.withColumns(
        {
            "block": F.floor(F.col("index") / block_size),
            "offset": F.col("index") % block_size,
        }
    )


def rolling_risk(paired_returns: DataFrame) -> DataFrame:
    """Compute each fund's rolling one-year return, volatility and Sharpe ratio on dates shared with the rate.

    A sliding frame would process every row 252 times, and differencing running sums would let one
    outlier price degrade the precision of all later variances. Instead, history is split into one-year
    blocks. Each window is the tail of one block plus the head of the next, and their moments merge exactly.
    """

    def compute_moments(frame: WindowSpec) -> Column:
        return F.struct(
            F.sum("log_return").over(frame).alias("fund"),
            F.sum("bench_return").over(frame).alias("rate"),
            F.var_pop("log_return").over(frame).alias("variance"),
        )

    def get_tail_moment(name: str) -> Column:
        return F.coalesce(F.col("tail")[name], F.lit(0.0))

    reverse_block_window = Window.partitionBy("cnpj", "block").orderBy(
        F.desc("ref_date")
    )
    moments_df = (
        _assign_blocks(paired_returns, TRADING_DAYS)
        .withColumn("head", compute_moments(cumulative_window("cnpj", "block")))
        .withColumn(
            "rest",
            compute_moments(
                reverse_block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("tail", F.lag("rest", TRADING_DAYS).over(date_window("cnpj")))
        .filter(F.col("index") >= TRADING_DAYS - 1)
    )

    head, n_head = F.col("head"), F.col("offset") + 1
    n_tail = TRADING_DAYS - n_head
    mean_diff = head["fund"] / n_head - get_tail_moment("fund") / F.greatest(
        n_tail, F.lit(1)
    )
    within_sum_squares = n_head * head["variance"] + n_tail * get_tail_moment(
        "variance"
    )
    total_sum_squares = (
        within_sum_squares + mean_diff * mean_diff * n_head * n_tail / TRADING_DAYS
    )
    volatility = zero_below(
        annualized_volatility_pct(F.sqrt(total_sum_squares / (TRADING_DAYS - 1))),
        ROLLING_FLAT_PCT,
    )
    return moments_df.select(
        "cnpj",
        "ref_date",
        growth_pct(head["fund"] + get_tail_moment("fund")).alias("return_pct"),
        growth_pct(head["rate"] + get_tail_moment("rate")).alias("cdi_pct"),
        volatility.alias("volatility_pct"),
    ).withColumn(
        "sharpe",
        sharpe_ratio(F.col("return_pct") - F.col("cdi_pct"), F.col("volatility_pct")),
    )


def ewma_volatility(returns: DataFrame) -> DataFrame:
    """Compute annualized volatility from an exponentially weighted moving average of squared returns.

    Dividing each term by its decay turns the recurrence into a running sum. This is done per block
    to keep the weights from overflowing, and each block carries over the previous block's final value.
    """
    decay = F.pow(F.lit(EWMA_DECAY), "offset")
    weight = F.when(F.col("index") == 0, 1.0).otherwise(1 - EWMA_DECAY)
    term = weight * F.col("log_return") * F.col("log_return")
    within_block = F.sum(term / decay).over(cumulative_window("cnpj", "block")) * decay
    block_end_value = F.when(
        F.col("offset") == _EWMA_BLOCK_SIZE - 1, F.col("within_block")
    )
    carryover = F.coalesce(
        F.last(block_end_value, ignorenulls=True).over(preceding_window("cnpj")),
        F.lit(0.0),
    )
    variance = F.col("within_block") + carryover * decay * EWMA_DECAY
    return (
        _assign_blocks(returns, _EWMA_BLOCK_SIZE)
        .withColumn("within_block", within_block)
        .select(
            "cnpj",
            "ref_date",
            annualized_volatility_pct(F.sqrt(variance)).alias("volatility_pct"),
        )
    )


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Find each run of valid prices below the fund's running maximum, with its peak, trough, recovery and depth."""
    prices_with_peak = prices.withColumns(
        {
            "peak": F.max(F.struct("quota", "ref_date")).over(
                cumulative_window("cnpj")
            ),
            "next_date": F.lead("ref_date").over(date_window("cnpj")),
        }
    )
    episodes = (
        prices_with_peak.filter("quota < peak.quota")
        .groupBy("cnpj", F.col("peak.ref_date").alias("peak_date"))
        .agg(
            F.min(F.struct("quota", "ref_date"))["ref_date"].alias("trough_date"),
            F.max_by("next_date", "ref_date").alias("recovery_date"),
            F.count("*").alias("n_prices"),
            ((1 - F.min("quota") / F.max("peak.quota")) * 100).alias("depth_pct"),
        )
    )
    depth_window = Window.partitionBy("cnpj").orderBy(F.desc("depth_pct"), "peak_date")
    return episodes.withColumn("is_deepest", F.row_number().over(depth_window) == 1)


def tail_risk(returns: DataFrame) -> DataFrame:
    """Compute historical value at risk, expected shortfall and downside volatility per fund and year."""
    fund_year_window = Window.partitionBy("cnpj", "year")
    ranked_df = returns.withColumn("year", F.year("ref_date")).withColumns(
        {
            "place": F.row_number().over(fund_year_window.orderBy("log_return")),
            "n_obs": F.count("*").over(fund_year_window),
        }
    )
    tail_loss = F.when(
        F.col("place") <= F.ceil(F.col("n_obs") / OBS_PER_TAIL_EVENT),
        0 - growth_pct(F.col("log_return")),
    )
    downside_return = F.least("log_return", F.lit(0.0))
    return (
        ranked_df.filter(F.col("n_obs") >= OBS_PER_TAIL_EVENT)
        .groupBy("cnpj", "year", "n_obs")
        .agg(
            F.min(tail_loss).alias("var_pct"),
            F.avg(tail_loss).alias("shortfall_pct"),
            F.max(tail_loss).alias("worst_pct"),
            annualized_volatility_pct(
                F.sqrt(F.avg(downside_return * downside_return))
            ).alias("downside_volatility_pct"),
        )
    )
