"""Tests for large-group operators, using low thresholds to force small inputs onto the distributed code path."""

import random
import statistics
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundmill.market import Market
from fundmill.operators import comovement, comparison
from fundmill.operators.graph import (
    connected_components,
    spanning_forest,
    with_component_groups,
)
from fundmill.operators.skew import fan_out_join, salted_lookup
from fundmill.operators.tiles import BLOCKS_PER_BUNDLE, map_tiles
from fundmill.plans import peers, peers_sql, reports, reports_sql
from fundmill.sources.tables import create_local_dataframe
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    find_connected_components,
    build_spanning_forest,
    collect_rows,
    run_sql,
    settings,
)


@pytest.fixture
def scattered(spark):
    """Simulate large inputs by disabling partition coalescing and auto-broadcast and shrinking Arrow batches."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, spark_conf):
        yield spark


def test_fan_out_join_salts_hot_key_without_dropping_rows(scattered):
    requests_df = scattered.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    values_df = create_local_dataframe(
        scattered, [(-1, 1), (-1, 2), (1, 3), (-2, 4)], "key bigint, value int"
    )
    joined_df = fan_out_join(requests_df, values_df, ["key"], salt="id", per_lane=50)
    assert_same_rows(
        joined_df.select("id", "value"),
        [(1, 3)]
        + [(request_id, v) for request_id in range(0, 3000, 3) for v in (1, 2)],
    )
    assert (
        max(row["count"] for row in joined_df.groupBy("key", "lane").count().collect())
        <= 2 * 100
    )


def test_component_groups_handle_long_chains_and_hubs(scattered):
    nodes = [f"{i:04d}" for i in range(400)]
    random.Random(2).shuffle(nodes)
    edges = [
        *pairwise(nodes[:150]),
        *pairwise(sorted(nodes[150:250])),
        *((nodes[250], n) for n in nodes[251:390]),
    ]
    edges += [edges[0], edges[1][::-1], (nodes[399], nodes[399])]
    grouped_df = with_component_groups(
        create_local_dataframe(scattered, zip(nodes), "cnpj string"),
        create_local_dataframe(scattered, edges, "id_a string, id_b string"),
    )
    expected = [
        (node, min(component), len(component))
        for node, component in find_connected_components(nodes, edges).items()
    ]
    assert_same_rows(grouped_df.select("cnpj", "group_id", "group_size"), expected)


def test_connected_components_match_reference_with_few_edges_per_step(scattered):
    nodes = list(range(-60, 60))
    random.Random(5).shuffle(nodes)
    edges = [
        *pairwise(nodes[:40]),
        *((59, node) for node in nodes[40:80]),
        *((0, node) for node in nodes[80:]),
    ]
    parents_df = connected_components(
        create_local_dataframe(scattered, edges, "id_a bigint, id_b bigint"),
        links_per_step=5,
    )
    root_by_node = {
        node: min(component)
        for node, component in find_connected_components(nodes, edges).items()
    }
    assert_same_rows(
        parents_df,
        [(node, root) for node, root in root_by_node.items() if node != root],
    )


def test_salted_lookup_distributes_hot_key_and_keeps_unmatched_rows(scattered):
    skewed_df = scattered.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 3)
    )
    joined_df = salted_lookup(
        skewed_df,
        create_local_dataframe(scattered, [(1, "one")], "key bigint, value string"),
        "key",
        "id",
    )
    counts_df = joined_df.groupBy("key", "value").count()
    assert_same_rows(counts_df, [(1, "one", 1000), (2, None, 1000), (None, None, 1000)])
    assert (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .filter("key = 1")
        .count()
        > 2
    )


def test_spanning_forest_matches_greedy_reference(scattered):
    rng = random.Random(3)
    edges = [
        (f"{group}{a:02d}", f"{group}{b:02d}", group, float(rng.randrange(20)))
        for group, size in (("x", 40), ("y", 4))
        for a, b in combinations(range(size), 2)
        if rng.random() < 0.5
    ]
    edges_df = create_local_dataframe(
        scattered, edges, "id_a string, id_b string, classe string, cost double"
    )
    forest_df = spanning_forest(edges_df)
    assert_same_rows(
        forest_df.select(*edges_df.columns),
        build_spanning_forest(sorted(edges, key=lambda edge: (edge[3], edge))),
    )


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (comovement.family_correlations, peers_sql.FAMILY_CORRELATIONS),
        (comovement.nearest_peers, peers_sql.CORRELATED_PEERS),
        (comovement.clone_groups, peers_sql.CLONE_FUND_GROUPS),
    ],
    ids=["pairs", "peers", "clones"],
)
def test_correlations_match_sql_with_small_tiles(
    scattered, data_dir, operator, statement
):
    market = Market(scattered, data_dir)
    assert_matches_sql(
        operator(market.business_day_returns, market.register, block_size=2),
        data_dir,
        statement,
    )


def test_map_tiles_emits_each_pair_once_across_bundles(spark):
    def list_pairs(tile):
        _, lower_idx, higher_idx = tile.pairs(
            np.ones((len(tile.left), len(tile.right)), bool)
        )
        return {
            "a": tile.rows["id"].take(lower_idx),
            "b": tile.rows["id"].take(higher_idx),
        }

    members_df = spark.range(60).withColumns(
        {"group": F.lit("all"), "n_blocks": F.lit(3 * BLOCKS_PER_BUNDLE + 1)}
    )
    pairs_df = map_tiles(members_df, ["group"], "id", list_pairs, "a bigint, b bigint")
    assert_same_rows(pairs_df.drop("group"), combinations(range(60), 2))


def test_tiled_correlation_matrix_matches_sql_for_large_request(scattered, awkward_dir):
    request_reports = reports.build_request_reports(scattered, awkward_dir)
    matrix_df = comparison.correlations(
        request_reports.members, request_reports.panel, block_size=2
    )
    assert_matches_sql(matrix_df, awkward_dir, reports_sql.CORRELATION_MATRIX)


def test_correlation_tree_matches_greedy_reference_regardless_of_tile_size(
    spark, data_dir
):
    pairs = collect_rows(run_sql(data_dir, peers_sql.CLASS_CORRELATIONS))
    edges = [(a, b, classe, corr) for a, b, classe, _, corr, _ in pairs if a < b]
    expected = build_spanning_forest(
        sorted(edges, key=lambda edge: (-round(edge[3], 7), edge))
    )
    market = Market(spark, data_dir)
    assert_same_rows(peers.correlation_tree(spark, data_dir), expected)
    assert_same_rows(
        comovement.correlation_tree(
            market.business_day_returns, market.register, block_size=3
        ),
        expected,
    )
