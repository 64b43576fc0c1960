"""Pairwise fund correlation analyses. Each job computes correlations per tile and keeps only the pairs it needs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.operators.correlation import correlate_tile, find_correlated_pairs
from fundmill.operators.graph import (
    select_forest_cells,
    spanning_forest,
    thin_links,
    with_component_groups,
)
from fundmill.operators.order_statistics import top_k
from fundmill.operators.packing import pack_series
from fundmill.operators.register import classified_funds, fund_families
from fundmill.operators.tiles import (
    BLOCK_SIZE,
    Tile,
    map_tiles,
    small_batches,
    with_block_count,
)
from fundmill.scratch import materialize

MIN_OVERLAP_DAYS = 120
N_PEERS = 5
CLONE_CORRELATION = 0.99

# Round correlations before ranking, so that near-ties are broken by id rather than by floating-point noise.
_RANK_DECIMALS = 7
_FUND_PAIR = {"id_a": "cnpj_a", "id_b": "cnpj_b"}


def _pack_group_members(
    returns: DataFrame, funds: DataFrame, group_col: str, min_days: int, block_size: int
) -> DataFrame:
    packed = pack_series(returns, ["cnpj"]).filter(F.size("days") >= min_days)
    return packed.join(
        with_block_count(funds.select("cnpj", group_col), [group_col], block_size),
        "cnpj",
    )


def _correlations_with_cost(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `correlate_tile` results and a cost matrix: 1 - rounded correlation, or infinity for invalid pairs."""
    n_obs, corr = correlate_tile(tile)
    is_valid = (
        (n_obs >= MIN_OVERLAP_DAYS)
        & ~np.isnan(corr)
        & (tile.left[:, None] != tile.right)
    )
    return n_obs, corr, np.where(is_valid, 1 - corr.round(_RANK_DECIMALS), np.inf)


def family_correlations(
    returns: DataFrame, register: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the correlation of each pair of funds in the same family with at least two overlapping days."""
    members = _pack_group_members(
        returns, fund_families(register), "family", 2, block_size
    )
    pairs = find_correlated_pairs(
        members, ["family"], "cnpj", min_obs=2
    ).withColumnsRenamed(_FUND_PAIR)
    return pairs.select("cnpj_a", "cnpj_b", "family", "n_obs", "corr")


def nearest_peers(
    returns: DataFrame,
    register: DataFrame,
    k: int = N_PEERS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each fund's ``k`` most correlated peers in the same class, with the fee difference for each."""

    def find_top_k_in_tile(tile: Tile) -> dict:
        matrices = _correlations_with_cost(tile)
        orientations = [(tile.left, tile.right, *matrices)]
        if not tile.on_diagonal:
            orientations.append(
                (tile.right, tile.left, *(matrix.T for matrix in matrices))
            )
        matches = []
        for funds, peer_funds, n_obs, corr, cost in orientations:
            top_idx = np.argsort(cost, axis=1, kind="stable")[:, :k]
            i, rank = np.nonzero(np.isfinite(np.take_along_axis(cost, top_idx, axis=1)))
            j = top_idx[i, rank]
            matches.append(
                (funds[i], peer_funds[j], n_obs[i, j], corr[i, j], cost[i, j])
            )
        fund_idx, peer_idx, n_obs, corr, cost = map(
            np.concatenate, zip(*matches, strict=True)
        )
        ids = tile.rows["cnpj"]
        fees = tile.rows["taxa_adm"].to_numpy()
        return {
            "cnpj": ids.take(fund_idx),
            "peer_cnpj": ids.take(peer_idx),
            "n_obs": n_obs,
            "corr": corr,
            "cost": cost,
            "fee_saving": fees[fund_idx] - fees[peer_idx],
        }

    members = _pack_group_members(
        returns, classified_funds(register), "classe", MIN_OVERLAP_DAYS, block_size
    )
    candidates = map_tiles(
        members.join(register.select("cnpj", "taxa_adm"), "cnpj"),
        ["classe"],
        "cnpj",
        find_top_k_in_tile,
        "cnpj string, peer_cnpj string, n_obs bigint, corr double, cost double, fee_saving double",
    )
    peers = top_k(candidates, ["cnpj"], ["cost", "peer_cnpj"], k)
    with small_batches(returns.sparkSession):
        return materialize(
            peers.select("cnpj", "rank", "peer_cnpj", "n_obs", "corr", "fee_saving")
        )


def _tile_spanning_forests(
    members: DataFrame, group_col: str, min_corr: float = -1.0
) -> DataFrame:
    """Return the edges of each tile's maximum spanning forest.

    An edge that closes a cycle within a tile cannot be in the global forest, so it is safe to drop.
    """

    def build_tile_forest(tile: Tile) -> dict:
        _, corr, cost = _correlations_with_cost(tile)
        cost[~tile.once(corr >= min_corr)] = np.inf
        cells, lower_idx, higher_idx = tile.pairs(
            select_forest_cells(cost, tile.left, tile.right, len(tile.rows))
        )
        ids = tile.rows["cnpj"]
        return {
            "id_a": ids.take(lower_idx),
            "id_b": ids.take(higher_idx),
            "corr": corr[cells],
            "cost": cost[cells],
        }

    schema = "id_a string, id_b string, corr double, cost double"
    with small_batches(members.sparkSession):
        return materialize(
            map_tiles(
                members,
                [group_col],
                "cnpj",
                build_tile_forest,
                schema,
                combine=thin_links,
            )
        )


def clone_groups(
    returns: DataFrame, register: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group each family's funds into connected components linked by near-perfect correlations."""
    members = _pack_group_members(
        returns, fund_families(register), "family", MIN_OVERLAP_DAYS, block_size
    )
    edges = _tile_spanning_forests(members, "family", CLONE_CORRELATION)
    return with_component_groups(register.select("cnpj"), edges).select(
        "cnpj", "group_id", "group_size"
    )


def correlation_tree(
    returns: DataFrame, register: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the maximum spanning forest of the correlation graph within each class."""
    members = _pack_group_members(
        returns, classified_funds(register), "classe", MIN_OVERLAP_DAYS, block_size
    )
    forest = spanning_forest(_tile_spanning_forests(members, "classe"))
    return forest.withColumnsRenamed(_FUND_PAIR).select(
        "cnpj_a", "cnpj_b", "classe", "corr"
    )
