"""Exact maximum inner product search (MIPS) using M-trees.

Vectors are hash-partitioned into bounded-size shards, and queries into blocks. Each task builds
the tree for one shard and searches it for one block. Per-shard results are then merged per query.

Vectors are augmented with one extra dimension so that all vectors in a shard have the same norm.
Queries are zero in that dimension, so their nearest neighbours have the largest inner products.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.columns import ColumnOrName
from spokewise.llm.arrays import list_sizes
from spokewise.llm.m_tree import MTree
from spokewise.operators.skew import repartition_across_cores
from spokewise.sources.scratch import materialize_to_parquet

COMPONENTS_PER_TASK = 2**21
# Inner products fit in 64 bits as long as squared norms stay below this limit.
_MAX_SQUARED_NORM = 9.2e18


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return up to `k` top vectors per query as `query_id`, `rank`, the id column and `score`.

    Both inputs must have integer ids and integer vectors; see `quantize`. Scores are exact, and
    ties are broken by ascending id. `skip_own_id` excludes the vector with the query's own id.

    Rows with a null id, vector or component are dropped, as are vectors whose squared norm
    overflows 64 bits. Shorter vectors, including empty ones, are zero-padded. Ids are deduplicated
    by keeping the lexicographically smallest vector. Other columns are ignored, and an empty input
    produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = (
        materialize_to_parquet(_prepare_vectors(df, id_col, vector_col))
        for df in (vectors, queries)
    )
    (n_vectors, vector_dim), (n_queries, query_dim) = (
        df.agg(F.count("*"), F.max(F.array_size("vector"))).first()
        for df in (vectors, queries)
    )
    rows_per_task = max(
        COMPONENTS_PER_TASK // max(vector_dim or 0, query_dim or 0, k), 1
    )
    n_blocks = max(math.ceil(n_queries / rows_per_task), 1)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_vectors / rows_per_task), math.ceil(n_cores / n_blocks))

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("id"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    vector_rows = vectors.select(
        "*", F.lit(False), hash_bucket(n_shards), explode_buckets(n_blocks)
    )
    query_rows = queries.select(
        "*", F.lit(True), explode_buckets(n_shards), hash_bucket(n_blocks)
    )
    tiles = vector_rows.union(query_rows).toDF(
        "id", "vector", "is_query", "shard", "block"
    )
    candidates = (
        repartition_across_cores(tiles, "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, skip_own_id),
            "query_id bigint, id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "id", "score")
    return ranked.filter(F.col("rank") <= k).withColumnRenamed("id", id_col)


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.toDF("id", "vector").filter(
        F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    """Return the top `k` vectors in one shard for each query in one block."""
    vector_lists = tile["vector"].combine_chunks()
    sizes = list_sizes(vector_lists)
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vector_lists.flatten().to_numpy()
    all_ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    ids = all_ids[~is_query]
    vectors = matrix[~is_query]
    results = [np.empty((3, 0), np.int64)]
    if len(ids) and is_query.any():
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        tree = MTree(
            np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
        )
        queries = matrix[is_query]
        neighbours = tree.nearest(
            np.column_stack([queries, np.zeros(len(queries))]), k + skip_own_id
        )
        for query_id, query, indices in zip(all_ids[is_query], queries, neighbours):
            if skip_own_id:
                indices = indices[ids[indices] != query_id]
            scores = vectors[indices] @ query
            top_k = np.lexsort([ids[indices], -scores])[:k]
            results.append(
                np.stack(
                    [np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k]]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "id", "score"]
    )
