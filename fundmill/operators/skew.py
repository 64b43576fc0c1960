"""Salted joins that mitigate data skew by spreading hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.session import SHUFFLE_PARTITIONS, estimate_partition_count

# For partition sizing, assume each request row matches about a year of daily rows.
_OUTPUT_ROWS_PER_REQUEST = 256


def fan_out_join(
    requests: DataFrame,
    data: DataFrame,
    join_keys: Sequence[str],
    salt: str,
    per_lane: int = 128,
) -> DataFrame:
    """Join each request row to all ``data`` rows with the same key, salting hot keys to avoid skew.

    Adaptive query execution only detects skew in join inputs, but here small inputs produce a large
    output. Each key's requests are hashed into buckets (``lane``) by their ``salt`` column, and the
    data is replicated to each bucket; a key with few requests has one bucket. The result is partitioned
    by ``join_keys`` and ``lane``, with a partition count that scales with both inputs.
    """
    join_keys = list(join_keys)
    bucket_counts = requests.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / per_lane).cast("int").alias("n_lanes")
    )
    salted_df = requests.join(bucket_counts, join_keys).withColumn(
        "lane", F.pmod(F.hash(salt), "n_lanes")
    )
    n_partitions = max(
        estimate_partition_count(data),
        estimate_partition_count(requests, _OUTPUT_ROWS_PER_REQUEST),
    )
    # If there are too many keys to broadcast, the sort-merge join shuffles the data into this many partitions too.
    matched_df = data.join(
        bucket_counts.repartition(n_partitions, *join_keys), join_keys
    )
    replicated_df = matched_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )
    salted_df, replicated_df = (
        df.drop("n_lanes").repartition(n_partitions, *join_keys, "lane")
        for df in (salted_df, replicated_df)
    )
    # Force a sort-merge join: broadcasting the requests would put all of a key's buckets in the task holding its data.
    return salted_df.hint("merge").join(replicated_df, [*join_keys, "lane"])


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, *salt: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per ``key``.

    The ``salt`` columns hash each key's rows into as many buckets as there are shuffle partitions. Lookup
    rows are replicated only to the buckets in use, so a rare key still needs just one copy. ``how`` must be
    "left", "inner" or "left_semi".
    """
    n_buckets = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salted_df = rows.withColumn("lane", F.pmod(F.xxhash64(*salt), F.lit(n_buckets)))
    replicated_df = salted_df.select(key, "lane").distinct().join(table, key)
    return salted_df.join(replicated_df, [key, "lane"], how).drop("lane")
