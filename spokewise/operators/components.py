"""Connected components by iterative edge contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.columns import explode_rows
from spokewise.operators.skew import join_lookup
from spokewise.sources.scratch import checkpoint_reliably, materialize_to_parquet

LINKS_PER_TASK = 250_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its `component`, identified by the smallest node id in it.

    `nodes` has a string or numeric `node` column, and `edges` has the endpoints `a` and `b`.
    Each iteration sorts the edges and contracts every chunk of `LINKS_PER_TASK` independently, so
    no task has to hold a whole component. Only local components that share a node are linked in
    the next iteration. Convergence is faster when adjacent nodes have ids that sort close together.
    """
    node_type = dict(nodes.dtypes)["node"]
    contract = partial(_contract_edges, max_rows=2 * LINKS_PER_TASK)
    labelled = nodes.withColumn("component", F.col("node"))
    edges = materialize_to_parquet(edges.where("a != b").select("a", "b"))
    while edge_count := edges.count():
        symmetric_edges = edges.select(explode_rows(("a", "b"), ("a", "b"), ("b", "a")))
        num_partitions = math.ceil(edge_count / LINKS_PER_TASK)
        edges_to_contract = (
            symmetric_edges.orderBy("a", "b") if num_partitions > 1 else symmetric_edges
        )
        # A node has one row per chunk that it appears in.
        node_window = Window.partitionBy("component").orderBy("piece")
        local_components = materialize_to_parquet(
            edges_to_contract.coalesce(num_partitions)
            .mapInPandas(contract, f"component {node_type}, piece {node_type}")
            .withColumn("joined_to", F.first("piece").over(node_window))
            .withColumn("is_first", F.row_number().over(node_window) == 1)
        )
        new_labels = local_components.where("is_first").select("component", "joined_to")
        labelled = (
            join_lookup(
                labelled, new_labels, ["component"], spread_by=["node"], how="left"
            )
            .withColumn("component", F.coalesce("joined_to", "component"))
            .drop("joined_to")
        )
        edges = (
            local_components.where("piece != joined_to")
            .select("piece", "joined_to")
            .toDF("a", "b")
        )
        edges = edges.distinct()
    return materialize_to_parquet(labelled)


def with_component_totals(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per connected component and join them back to each node."""
    labelled = connected_components(nodes, edges)
    per_component = checkpoint_reliably(labelled.groupBy("component").agg(*aggregates))
    return join_lookup(labelled, per_component, ["component"], spread_by=["node"]).drop(
        "component"
    )


def _contract_edges(
    batches: Iterator[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    """Label each node with the smallest node it is connected to within a chunk of edges."""
    for edges in _rebatch(batches, max_rows):
        codes, node_ids = pd.factorize(
            np.concatenate([edges["a"], edges["b"]]), sort=True
        )
        endpoints = codes.reshape(2, -1)
        parent = np.arange(len(node_ids))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pd.DataFrame({"component": node_ids, "piece": node_ids[parent]})


def _rebatch(batches: Iterator[pd.DataFrame], max_rows: int) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= max_rows:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)
