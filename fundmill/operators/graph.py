"""Connected components and spanning forests. Edges have ``id_a`` and ``id_b``, both strings or both numeric."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.operators.skew import salted_lookup
from fundmill.scratch import materialize

EDGES_PER_BATCH = 500_000

_EDGE_ORDER = ("cost", "id_a", "id_b")


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest index in its component, given edges from ``a`` to ``b``. Runs within a task."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[a] != labels[b]).any():
        a, b = a[labels_differ], b[labels_differ]
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def select_forest_edges(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum spanning forest as a mask over edges sorted by ascending cost. Runs within a task."""
    selected = np.zeros(len(a), bool)
    labels = np.arange(n_nodes)
    active = np.arange(len(a))
    while len(active := active[labels[a[active]] != labels[b[active]]]):
        min_edges = np.full(n_nodes, len(a))
        np.minimum.at(min_edges, labels[a[active]], active)
        np.minimum.at(min_edges, labels[b[active]], active)
        selected[min_edges[min_edges < len(a)]] = True
        labels = label_components(a[selected], b[selected], n_nodes)
    return selected


def select_forest_cells(
    cost: np.ndarray, left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum spanning forest as a mask over a ``cost`` matrix, breaking ties by node index.

    ``left`` and ``right`` are the ascending node indices of the rows and columns. Infinite cost means no edge.
    Runs within a task. Each pass lists only the cheapest edge per row and column, never all cells.
    """
    selected = np.zeros(cost.shape, bool)
    labels = np.arange(n_nodes)
    cost = cost.copy()
    while np.isfinite(cost).any():
        i = np.concatenate([np.arange(len(left)), cost.argmin(axis=0)])
        j = np.concatenate([cost.argmin(axis=1), np.arange(len(right))])
        order = np.lexsort(
            (np.maximum(left[i], right[j]), np.minimum(left[i], right[j]), cost[i, j])
        )
        components = labels[np.concatenate([left, right])]
        min_edges = order[np.unique(components[order], return_index=True)[1]]
        min_edges = min_edges[np.isfinite(cost[i[min_edges], j[min_edges]])]
        selected[i[min_edges], j[min_edges]] = True
        labels = label_components(
            labels[left[i[min_edges]]], labels[right[j[min_edges]]], n_nodes
        )[labels]
        cost[labels[left][:, None] == labels[right]] = np.inf
    return selected


def _index_nodes(
    ids_a: pa.Array, ids_b: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    nodes = pc.unique(pa.concat_arrays([ids_a, ids_b])).sort()
    return (
        pc.index_in(ids_a, nodes).to_numpy(),
        pc.index_in(ids_b, nodes).to_numpy(),
        nodes,
    )


def _local_spanning_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    a, b, nodes = _index_nodes(edges["id_a"], edges["id_b"])
    order = np.lexsort((b, a, edges["cost"].to_numpy()))
    return edges.take(order[select_forest_edges(a[order], b[order], len(nodes))])


def thin_links(
    batches: Iterator[pa.RecordBatch], links_per_step: int = EDGES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Prune edges that close a cycle of cheaper edges within a task, without changing the `spanning_forest` result.

    The buffer is pruned whenever it doubles in size, and flushed before it outgrows ``links_per_step``.
    """
    buffer, n_buffered, n_retained = [], 0, 0
    for batch in filter(len, batches):
        buffer = [*buffer, batch]
        n_buffered = n_buffered + len(batch)
        if n_buffered > 2 * n_retained:
            buffer = [_local_spanning_forest(pa.concat_batches(buffer))]
            n_buffered = n_retained = len(buffer[0])
            if 2 * n_retained > links_per_step:
                yield buffer.pop()
                n_buffered = n_retained = 0
    if n_buffered:
        yield _local_spanning_forest(pa.concat_batches(buffer))


def _local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    a, b, nodes = _index_nodes(*edges.columns)
    labels = label_components(a, b, len(nodes))
    return pa.record_batch({"node": nodes, "parent": nodes.take(labels)}).filter(
        labels != np.arange(len(nodes))
    )


def _contract_local_components(edges: DataFrame, links_per_step: int) -> DataFrame:
    """Within each chunk of consecutive edges, set each node's ``parent`` to the lowest id in its component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer = [*buffer, batch]
            n_buffered = n_buffered + len(batch)
            if n_buffered >= links_per_step:
                chunk = pa.concat_batches(buffer)
                # The last node's edges may continue in the next batch, so defer them unless they fill this chunk.
                split_idx = chunk["node"].index(chunk["node"][-1]).as_py() or len(chunk)
                yield _local_components(chunk[:split_idx])
                buffer = [chunk[split_idx:]]
                n_buffered = len(chunk) - split_idx
        if n_buffered:
            yield _local_components(pa.concat_batches(buffer))

    return materialize(edges.mapInArrow(contract_partition, edges.schema.toNullable()))


def _find_unresolved_nodes(parents: DataFrame, links_per_step: int) -> DataFrame:
    """Find nodes that have a parent and at least one other edge, with their ``lowest`` parent and salt bucket count."""
    endpoints = parents.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent"
    )
    n_salts = F.ceil(F.count("*") / links_per_step).cast("int").alias("n_lanes")
    nodes = endpoints.groupBy("end").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("n_links"), n_salts
    )
    unresolved = nodes.filter((F.col("lowest") < F.col("end")) & (F.col("n_links") > 1))
    return materialize(
        unresolved.select(F.col("end").alias("parent"), "lowest", "n_lanes")
    )


def _large_star(parents: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Reattach each unresolved node's children to its lowest parent, salting the join for high-degree nodes."""
    skewed_nodes = unresolved.filter("n_lanes > 1").drop("lowest")
    salt = F.pmod(F.hash("node"), F.coalesce("n_lanes", F.lit(1)))
    salted = parents.join(skewed_nodes, "parent", "left").select(
        "node", "parent", salt.alias("lane")
    )
    replicated = unresolved.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    )
    return salted.join(replicated, ["parent", "lane"], "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def connected_components(
    edges: DataFrame, links_per_step: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to the lowest id in its component, ``parent``. The root itself has no row.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), whose iteration count is logarithmic in the longest path. The small-star step handles
    about ``links_per_step`` edges at a time, which reduces iterations and bounds memory per task.
    """
    parents = _contract_local_components(
        edges.select(F.col("id_a").alias("node"), F.col("id_b").alias("parent")),
        links_per_step,
    )
    while not (unresolved := _find_unresolved_nodes(parents, links_per_step)).isEmpty():
        # Each chunk emits one parent per node, so a node has few edges here regardless of its original degree.
        by_node = (
            _large_star(parents, unresolved)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        parents = _contract_local_components(by_node, links_per_step)
    return parents


def with_component_groups(funds: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id``, the lowest id in each fund's connected component, and ``group_size``."""
    components = connected_components(edges).toDF("cnpj", "group_id")
    sizes = components.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    grouped = funds.join(components, "cnpj", "left").withColumn(
        "group_id", F.coalesce("group_id", "cnpj")
    )
    return salted_lookup(grouped, sizes, "group_id", "cnpj").fillna(1, "group_size")


def _contract_edges(edges: DataFrame, selected_edges: DataFrame) -> DataFrame:
    """Merge the components joined by ``selected_edges``, keeping the cheapest edge between each remaining pair."""
    parents = connected_components(selected_edges)
    for endpoint, other_endpoint in (("id_a", "id_b"), ("id_b", "id_a")):
        edges = salted_lookup(
            edges, parents.toDF(endpoint, "parent"), endpoint, other_endpoint
        )
        edges = edges.withColumn(endpoint, F.coalesce("parent", endpoint)).drop(
            "parent"
        )
    return (
        edges.filter("id_a != id_b")
        .groupBy(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
        )
        .agg(F.min("link").alias("link"))
    )


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of the minimum spanning forest by ``cost``, breaking ties by id.

    Uses Boruvka's algorithm: each pass adds every tree's cheapest outgoing edge, at least halving the tree count.
    """
    payload_cols = [name for name in edges.columns if name not in _EDGE_ORDER]
    remaining = materialize(
        edges.select(
            "id_a", "id_b", F.struct(*_EDGE_ORDER, *payload_cols).alias("link")
        )
    )
    forest = [remaining.limit(0)]
    while not remaining.isEmpty():
        min_edge = F.min(F.struct("link", "id_a", "id_b")).alias("best")
        by_tree = remaining.withColumn(
            "tree", F.explode(F.array("id_a", "id_b"))
        ).groupBy("tree")
        forest.append(materialize(by_tree.agg(min_edge).select("best.*").distinct()))
        remaining = materialize(_contract_edges(remaining, forest[-1]))
    return reduce(DataFrame.unionByName, (df.select("link.*") for df in forest))
