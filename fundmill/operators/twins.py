"""Find fund pairs with near-duplicate returns within a year using locality-sensitive hashing (LSH).

Each hash bit records which side of a fixed random hyperplane a fund's centred returns lie on (Charikar,
2002). Near-duplicates collide only when hashed over shared days that account for most of their variance.
The year is therefore divided into a grid of start and end dates. Each fund is hashed over every span it
covers and could share with a near-duplicate, and two funds are matched on their longest common span.

No grid can avoid every gap within a series, and a single missing day may account for most of the other
fund's variance. Funds with gaps therefore skip LSH and are compared with every fund in the same year.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.operators.correlation import (
    PAIRS_SCHEMA,
    centre_rows,
    find_correlated_pairs,
    find_qualifying_pairs,
)
from fundmill.operators.graph import connected_components
from fundmill.operators.packing import as_matrix, pack_series
from fundmill.operators.tiles import BLOCK_SIZE, Tile, map_tiles, with_block_count
from fundmill.scratch import materialize
from fundmill.session import repartition_for_compute

NEAR_DUPLICATE_MIN_CORR = 0.995
NEAR_DUPLICATE_MIN_DAYS = 200
TARGET_RECALL = 0.95

_DAYS_OF_YEAR = 366
_GRID_DAYS = 14
# A fund may miss this many days at either end of the year and still cover it, since all funds miss holidays.
_GRACE_DAYS = 4
_BITS_PER_BAND = 48
# Spans omit some shared days and funds may lack a few at the edges, so allow for twice the correlation distance.
_BIT_MATCH_PROBABILITY = 1 - math.acos(1 - 2 * (1 - NEAR_DUPLICATE_MIN_CORR)) / math.pi
_N_BANDS = math.ceil(
    math.log(1 - TARGET_RECALL) / math.log(1 - _BIT_MATCH_PROBABILITY**_BITS_PER_BAND)
)


def _trimmed_days(steps: int) -> int:
    """Return the number of days trimmed from one end of the year for a grid offset of ``steps``."""
    return _GRACE_DAYS + steps * _GRID_DAYS if steps > 0 else 0


def _first_grid_steps(observed: np.ndarray) -> np.ndarray:
    """Return the first grid step that each fund's series covers."""
    return np.ceil((observed.argmax(axis=1) - _GRACE_DAYS) / _GRID_DAYS)


def _hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield LSH buckets per fund-year and span. ``sets_span`` flags funds whose own start or end bounds the span."""
    hyperplanes = np.random.default_rng(0).standard_normal(
        (_DAYS_OF_YEAR, _N_BANDS * _BITS_PER_BAND), np.float32
    )
    n_steps = (_DAYS_OF_YEAR - NEAR_DUPLICATE_MIN_DAYS) // _GRID_DAYS + 2
    for batch in batches:
        returns = as_matrix(batch, np.arange(_DAYS_OF_YEAR))
        observed = ~np.isnan(returns)
        fund_start_offsets = _first_grid_steps(observed)
        fund_end_offsets = _first_grid_steps(observed[:, ::-1])
        for span, (start_offset, end_offset) in enumerate(np.ndindex(n_steps, n_steps)):
            max_shared_days = observed[
                :,
                _trimmed_days(start_offset - 1) : _DAYS_OF_YEAR
                - _trimmed_days(end_offset - 1),
            ].sum(axis=1)
            rows = np.flatnonzero(
                (fund_start_offsets <= start_offset)
                & (fund_end_offsets <= end_offset)
                & (max_shared_days >= NEAR_DUPLICATE_MIN_DAYS)
            )
            if not len(rows):
                continue
            days = slice(
                _trimmed_days(start_offset), _DAYS_OF_YEAR - _trimmed_days(end_offset)
            )
            sign_bits = (
                centre_rows(returns[rows, days]).astype(np.float32) @ hyperplanes[days]
                > 0
            )
            band_bytes = np.packbits(sign_bits).reshape(len(rows), _N_BANDS, -1)
            hashes = np.pad(
                band_bytes, ((0, 0), (0, 0), (0, 8 - band_bytes.shape[2]))
            ).view("<i8")[..., 0]
            # Skip zero hashes: returns that are constant over a span lie on every hyperplane and carry no signal.
            row_indices, bands = np.nonzero(hashes)
            sets_span = (
                fund_start_offsets == start_offset
                if start_offset
                else fund_end_offsets == end_offset
            )
            funds = batch.select(["year", "fund"]).take(rows[row_indices])
            buckets = (span * _N_BANDS + bands) << _BITS_PER_BAND | hashes[
                row_indices, bands
            ]
            columns = [*funds.columns, buckets, sets_span[rows[row_indices]]]
            yield pa.record_batch(columns, ["year", "fund", "bucket", "sets_span"])


def _with_gap_flag(packed: DataFrame) -> DataFrame:
    """Add ``pauses``, true if a fund is missing a day within its own date range that another fund has."""
    days = packed.select("year", F.explode("days").alias("day"))
    calendars = materialize(
        days.groupBy("year").agg(F.sort_array(F.collect_set("day")).alias("calendar"))
    )
    first_pos, last_pos = (
        F.array_position("calendar", bound_func("days"))
        for bound_func in (F.array_min, F.array_max)
    )
    return (
        packed.join(calendars, "year")
        .withColumn("pauses", F.size("days") < last_pos - first_pos + 1)
        .drop("calendar")
    )


def _near_duplicates_with_gaps(funds: DataFrame, block_size: int) -> DataFrame:
    """Find all near-duplicate pairs in which at least one fund has gaps.

    Funds with and without gaps are assigned to separate blocks, so tiles without gaps can be skipped.
    """

    def compare_tile(tile: Tile) -> dict:
        if not tile.rows["pauses"].to_numpy().any():
            return {}
        return find_qualifying_pairs(
            tile, "cnpj", NEAR_DUPLICATE_MIN_DAYS, NEAR_DUPLICATE_MIN_CORR
        )

    has_gaps = F.col("pauses")
    fund_hash = F.xxhash64("cnpj")
    block_counts = funds.groupBy("year").agg(
        F.ceil(F.count_if(has_gaps) / block_size).alias("n_pausing"),
        F.ceil(F.count_if(~has_gaps) / block_size).alias("n_steady"),
    )
    years_with_gaps = materialize(
        block_counts.filter("n_pausing > 0").withColumn(
            "n_blocks", F.expr("n_pausing + n_steady")
        )
    )
    block = F.when(has_gaps, F.pmod(fund_hash, "n_pausing")).otherwise(
        F.col("n_pausing") + F.pmod(fund_hash, "n_steady")
    )
    return map_tiles(
        funds.join(years_with_gaps, "year"),
        ["year"],
        "cnpj",
        compare_tile,
        PAIRS_SCHEMA,
        block,
    )


def _lsh_candidate_groups(gap_free_funds: DataFrame) -> DataFrame:
    """Return each ``fund`` with a hash collision and the id of its connected component as ``leader``."""
    hashed = repartition_for_compute(gap_free_funds, "fund").mapInArrow(
        _hash_spans, "year int, fund bigint, bucket bigint, sets_span boolean"
    )
    # If no fund in a bucket bounds the span, they all share a longer span and can be matched there instead.
    representatives = (
        hashed.filter("sets_span")
        .groupBy("year", "bucket")
        .agg(F.min("fund").alias("id_b"))
    )
    edges = (
        hashed.join(representatives, ["year", "bucket"])
        .select(F.col("fund").alias("id_a"), "id_b")
        .filter("id_a != id_b")
    )
    components = connected_components(edges)
    return (
        components.select(F.explode(F.array("node", "parent")), "parent")
        .toDF("fund", "leader")
        .distinct()
    )


def find_yearly_near_duplicates(
    returns: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find near-duplicate fund pairs for each year. The search is approximate and may miss a few pairs.

    A pair must reach `NEAR_DUPLICATE_MIN_CORR` over at least `NEAR_DUPLICATE_MIN_DAYS` shared days.

    For funds without gaps, exact correlations are computed only within LSH candidate groups. Buckets that
    share a fund are merged, so each fund belongs to one group regardless of how many collisions it has.
    Funds with gaps are compared exhaustively, so none of their pairs are missed. That cost scales with
    the number of funds with gaps times the total number of funds in the year.
    """
    year_start = F.unix_date(F.make_date("year", F.lit(1), F.lit(1)))
    packed = materialize(
        pack_series(returns.withColumn("year", F.year("ref_date")), ["cnpj", "year"])
        .filter(
            (F.size("days") >= NEAR_DUPLICATE_MIN_DAYS)
            & (F.array_min("values") < F.array_max("values"))
        )
        .withColumn("days", F.transform("days", lambda day: day - year_start))
        .withColumn("fund", F.monotonically_increasing_id())
    )
    funds = _with_gap_flag(packed)
    candidate_groups = materialize(
        with_block_count(
            _lsh_candidate_groups(funds.filter("NOT pauses")), ["leader"], block_size
        )
    )
    candidates = packed.join(candidate_groups, "fund")
    return (
        find_correlated_pairs(
            candidates,
            ["year", "leader"],
            "cnpj",
            NEAR_DUPLICATE_MIN_DAYS,
            NEAR_DUPLICATE_MIN_CORR,
        )
        .drop("leader")
        .unionByName(_near_duplicates_with_gaps(funds, block_size))
        .withColumnsRenamed({"id_a": "cnpj_a", "id_b": "cnpj_b"})
    )
