"""Gaps-and-islands aggregation of consecutive equal values in a fund's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmill.operators.returns import date_window, cumulative_window


def aggregate_runs(df: DataFrame, value_col: str, *aggregates: Column) -> DataFrame:
    """Aggregate each fund's runs of consecutive equal ``value_col`` values, with ``first_date`` and ``last_date``."""
    return (
        df.withColumn(
            "changes", F.col(value_col) != F.lag(value_col).over(date_window("cnpj"))
        )
        .withColumn("run", F.count_if("changes").over(cumulative_window("cnpj")))
        .groupBy("cnpj", "run", value_col)
        .agg(
            F.min("ref_date").alias("first_date"),
            F.max("ref_date").alias("last_date"),
            *aggregates
        )
        .drop("run")
    )
