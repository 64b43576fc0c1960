"""Property-based tests for the NumPy routines that run inside Spark tasks. No Spark session is needed."""

import statistics
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from fundmill.operators.correlation import correlate_tile
from fundmill.operators.graph import (
    select_forest_cells,
    select_forest_edges,
    label_components,
    thin_links,
)
from fundmill.operators.portfolios import RIDGE, minimum_variance, risk_parity
from fundmill.operators.tiles import Tile
from tests.support import find_connected_components, build_spanning_forest

many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)

texts = st.lists(
    st.lists(st.text("AB1Z", min_size=1, max_size=6), min_size=1, max_size=4).map(
        " ".join
    ),
    min_size=1,
)
words = st.text("ABC1", min_size=1, max_size=9) | st.sampled_from(
    ["DE", "FUNDO", "INVESTIMENTO"]
)
long_texts = st.lists(
    st.lists(words, min_size=1, max_size=10).map(" ".join), min_size=1, max_size=2
)
edge_lists = st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=40)
# Covers flat rates, small returns, and outliers caused by mistyped prices.
daily_values = st.sampled_from([0.0, 0.000247, 0.000248, -0.013, 0.02, 4.6, -4.6])
series = st.lists(
    st.dictionaries(st.integers(0, 9), daily_values), min_size=1, max_size=5
)


@st.composite
def fund_shocks(draw) -> np.ndarray:
    """Generate shocks for funds that may be constant, identical, anticorrelated or differ in volatility by ~1e6x."""
    rng = np.random.default_rng(draw(st.integers(0, 10_000)))
    factors = rng.standard_normal((draw(st.integers(1, 30)), 60))
    scales = draw(
        st.lists(
            st.sampled_from([0, 1e-6, 1e-4, 0.01, -0.01, 0.5]), min_size=2, max_size=70
        )
    )
    scales *= draw(st.sampled_from([1, 5]))
    loadings = rng.choice([0, 1, 0.3], (len(scales), len(factors)))
    return 2 * np.array(scales)[:, None] * loadings @ factors


@many_examples
@given(edge_lists)
def test_components_and_spanning_forest_match_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert label_components(src, dst, 15).tolist() == [
        min(component)
        for component in find_connected_components(range(15), edges).values()
    ]
    expected_edges = build_spanning_forest(
        [(*edge, index) for index, edge in enumerate(edges)]
    )
    assert np.flatnonzero(select_forest_edges(src, dst, 15)).tolist() == [
        index for *_, index in expected_edges
    ]


@many_examples
@given(st.integers(0, 10_000), st.booleans())
def test_cost_matrix_spanning_forest_matches_kruskal_with_ties(seed, on_diagonal):
    rng = np.random.default_rng(seed)
    left_mask = rng.permutation(15) < rng.integers(1, 15)
    left, right = (
        [np.arange(15)] * 2
        if on_diagonal
        else map(np.flatnonzero, (left_mask, ~left_mask))
    )
    cost = rng.integers(0, 4, (len(left), len(right))).astype(float)
    cost[
        (rng.random(cost.shape) < rng.random())
        | (on_diagonal & (left[:, None] >= right))
    ] = np.inf
    sorted_edges = sorted(
        (cost[i, j], *sorted([left[i], right[j]]), i, j)
        for i, j in np.argwhere(np.isfinite(cost))
    )
    expected_edges = build_spanning_forest([edge[1:] for edge in sorted_edges])
    assert np.argwhere(select_forest_cells(cost, left, right, 15)).tolist() == sorted(
        [i, j] for *_, i, j in expected_edges
    )


@many_examples
@given(edge_lists, st.sampled_from([1, 8, 100]))
def test_edge_pruning_preserves_minimum_spanning_forest(edges, edges_per_step):
    def compute_forest(batches):
        rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        return build_spanning_forest(sorted(rows, key=lambda row: (row[2], row)))

    weighted_edges = pa.RecordBatch.from_pylist(
        [{"id_a": a, "id_b": b, "cost": (a + b) % 3.0} for a, b in edges]
    )
    batches = [weighted_edges[start : start + 3] for start in range(0, 45, 3)]
    assert compute_forest(thin_links(iter(batches), edges_per_step)) == compute_forest(
        batches
    )


@many_examples
@given(series)
def test_correlation_uses_pairwise_complete_observations(funds):
    series_table = pa.table(
        {
            "days": pa.array([list(fund) for fund in funds], pa.list_(pa.int32())),
            "values": pa.array(
                [list(fund.values()) for fund in funds], pa.list_(pa.float64())
            ),
        }
    )
    fund_indices = np.arange(len(funds))
    n_obs, corr = correlate_tile(Tile(series_table, fund_indices, fund_indices))
    for i, j in np.ndindex(corr.shape):
        x, y = (
            [fund[day] for day in funds[i].keys() & funds[j].keys()]
            for fund in (funds[i], funds[j])
        )
        expected = (
            statistics.correlation(x, y)
            if len(set(x)) > 1 and len(set(y)) > 1
            else np.nan
        )
        assert (n_obs[i, j], corr[i, j]) == pytest.approx(
            (len(x), expected), abs=1e-10, nan_ok=True
        )


@many_examples
@given(fund_shocks())
@example(np.outer([6, -6, 1.8, -1.8] * 8, np.sin(np.arange(60))))
def test_optimizers_converge_on_degenerate_covariances(shocks):
    covariance = shocks @ shocks.T + RIDGE * np.eye(len(shocks))
    weights = minimum_variance(shocks)
    weights /= weights.sum()
    assert weights.min() >= 0
    assert (covariance @ weights).min() >= (weights @ covariance @ weights) * (1 - 1e-4)

    holdings = risk_parity(shocks)
    assert holdings.min() > 0
    assert holdings * (covariance @ holdings) == pytest.approx(1, abs=1e-4)
