"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Two similar sets must share a token in their prefixes of rarest tokens. Each set extends its prefix
while the estimated cost decreases, and a pair is verified only if its prefixes share
correspondingly more tokens (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

Only short posting lists are self-joined. The sets in a longer list are grouped around its most
typical set, the hub, and verified against it. Sets that match the hub are already connected. The
rest are compared with the group in tiles of bounded size, using the same prefix filter.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.columns import integer_divide
from spokewise.llm.arrays import (
    sum_by_group,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
)
from spokewise.llm.shingle_sets import build_shingle_sets
from spokewise.llm.tasks import look_up, text_of, unique_column_name, with_lookup
from spokewise.operators.components import connected_components
from spokewise.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8

MAX_PAIRWISE_POSTINGS = 8
# Target number of tokens per block of a large group. Each set also adds a fixed overhead.
BLOCK_TOKENS = 2**18
_TOKENS_PER_SET = 256


def similarity_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster similar documents, returning only each row's integer id, `n_shingles` and `component_id`.

    A document is represented by its set of `shingle_words`-word shingles, or by a single shingle if
    it is shorter. Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked
    when their Jaccard similarity is at least `threshold`, and `component_id` is the smallest id in
    the connected component. The result is exact regardless of text length or group size.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null id are never
    linked either, and get a null component. Each id must identify a single text; duplicate rows get
    the same result.
    """
    members, links = _similarity_join(
        docs, shingle_words, threshold, id_col, text_col, every_link=False
    )
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(nodes, links).withColumnRenamed(
        "node", "representative"
    )
    return look_up(members, components, ["representative"], "id", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "representative").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, as defined in `similarity_components`.

    Documents with identical shingle sets form one class, identified by its smallest id. Returns the
    similar pairs of classes (`a` < `b`) and a mapping from each row's id to its class. The number of
    pairs is quadratic in the size of a group of distinct near-duplicates.
    """
    members, links = _similarity_join(
        docs, shingle_words, threshold, id_col, text_col, every_link=True
    )
    pairs = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return pairs, members.select("id", "representative").toDF(id_col, "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by `similarity_components`, keeping one row with the smallest id per component."""
    components = similarity_components(docs, shingle_words, threshold, id_col, text_col)
    # Surviving rows per id, only for ids that must be dropped (0) or deduplicated (more than 1).
    survivor_counts = materialize_to_parquet(
        components.toDF("key", "size", "component")
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.count_if(F.col("key") == F.col("component")).alias("value"))
        .filter("value != 1")
    )
    count_col = unique_column_name(docs)
    with_counts = with_lookup(
        docs, F.col(id_col).cast("bigint"), survivor_counts, count_col
    )
    deduped = with_counts.filter(F.col(count_col).isNull())
    if not survivor_counts.filter("value > 1").isEmpty():
        deduped = deduped.unionByName(
            with_counts.filter(F.col(count_col) > 1).dropDuplicates([id_col])
        )
    return deduped.drop(count_col)


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    id_col: str,
    text_col: str,
    every_link: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's representative and the links between representatives.

    Unless `every_link` is set, links that do not affect the connected components may be omitted.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must lie above 0 and up to 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        text_of(text_col).alias("text"), F.col(id_col).cast("bigint").alias("id")
    )
    members, sets = build_shingle_sets(texts, shingle_words, exact_threshold)
    verified = materialize_to_parquet(
        _verify_candidates(
            materialize_to_parquet(_generate_candidates(sets, exact_threshold)),
            sets,
            exact_threshold,
        )
    )
    large_groups = verified.filter("with_hub").select(
        F.col("b").alias("hub"),
        F.col("a").alias("id"),
        "size",
        (F.col("linked") & F.lit(not every_link)).alias("settled"),
    )
    links = verified.filter("linked AND a != b").select("a", "b")
    return members, materialize_to_parquet(
        links.union(_join_large_groups(large_groups, sets, exact_threshold, every_link))
    )


def _meets_threshold(
    threshold: Fraction, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _generate_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by prefix filtering.

    Short posting lists yield the pairs with enough prefix matches. Long lists pair each member `a`
    with the hub `b`.
    """
    postings = sets.select(
        "id",
        "size",
        "matches",
        "typicality",
        F.array_size("tokens").cast("bigint").alias("shared"),
        F.posexplode(F.slice("tokens", 1, F.col("prefix"))).alias("position", "token"),
    )
    # Positional filter: if a token is among a pair's first `matches` common tokens, at most
    # `matches` - 1 earlier tokens can contribute to the overlap.
    max_overlap = F.col("shared") - F.greatest(
        F.col("position") - F.col("matches") + 1, F.lit(0)
    )
    scaled_overlap = max_overlap * (threshold.numerator + threshold.denominator)
    max_partner_size = integer_divide(scaled_overlap, threshold.numerator) - F.col(
        "size"
    )
    postings = postings.withColumn("max_partner", max_partner_size)
    long_lists = materialize_to_parquet(
        postings.groupBy("token")
        .agg(
            F.count("*").alias("length"),
            F.min("size").alias("smallest"),
            F.max(F.struct("typicality", "id"))["id"].alias("hub"),
        )
        .filter(F.col("length") > MAX_PAIRWISE_POSTINGS)
        .drop("length")
    )
    postings = look_up(postings, long_lists, ["token"], "id", "left")
    hub_pairs = (
        postings.filter("max_partner >= smallest").select("id", "hub").distinct()
    )
    short_postings = postings.filter("hub IS NULL").select(
        "token", "id", "size", "matches", "max_partner"
    )
    direct_pairs = (
        short_postings.alias("x")
        .join(short_postings.alias("y"), "token")
        .filter("x.id < y.id AND x.size <= y.max_partner AND y.size <= x.max_partner")
        .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .agg((F.count("*") >= F.min(F.least("x.matches", "y.matches"))).alias("enough"))
        .filter("enough")
    )
    return direct_pairs.select("a", "b", F.lit(False).alias("with_hub")).union(
        hub_pairs.withColumn("with_hub", F.lit(True))
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add the `size` of `a` and a `linked` flag for pairs that meet the threshold.

    The join on `b` is skewed, because hubs are hot keys.
    """
    sets = sets.select("id", "size", "tokens")
    with_b = look_up(pairs, sets.toDF("b", "b_size", "b_tokens"), ["b"], "a")
    overlap = F.array_size(F.array_intersect("tokens", "b_tokens")).cast("bigint")
    is_linked = _meets_threshold(threshold, overlap, F.col("size") + F.col("b_size"))
    return with_b.join(sets.withColumnRenamed("id", "a").hint("merge"), "a").select(
        *pairs.columns, "size", is_linked.alias("linked")
    )


def _join_large_groups(
    large_groups: DataFrame, sets: DataFrame, threshold: Fraction, every_link: bool
) -> DataFrame:
    """Split each group into blocks, and join each non-`settled` block with all blocks of its group."""
    is_settled = F.col("settled")

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.col("size") + _TOKENS_PER_SET).otherwise(0)
        return F.ceil(F.sum(weight) / BLOCK_TOKENS)

    block_counts = materialize_to_parquet(
        large_groups.groupBy("hub")
        .agg(
            count_blocks(~is_settled).alias("n_open"),
            count_blocks(is_settled).alias("n_settled"),
        )
        .filter("n_open > 0")
    )
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    id_hash = F.xxhash64("id")
    block = F.when(is_settled, n_open + F.pmod(id_hash, n_settled)).otherwise(
        F.pmod(id_hash, n_open)
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    tiles = (
        look_up(large_groups.drop("size"), block_counts, ["hub"], "id")
        .join(sets, "id")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            "hub",
            F.least("block", "partner").alias("left"),
            F.greatest("block", "partner").alias("right"),
            *("block", "id", "size", "tokens", "prefix", "matches"),
        )
    )
    return tiles.groupBy("hub", "left", "right").applyInArrow(
        lambda tile: _join_tile(threshold, every_link, tile), "a bigint, b bigint"
    )


def _join_tile(threshold: Fraction, every_link: bool, tile: pa.Table) -> pa.Table:
    """Find similar pairs between two blocks, skipping already connected pairs unless `every_link`."""
    columns = "id", "size", "prefix", "matches", "block", "left", "right"
    ids, sizes, prefix_lengths, min_matches, block, left, right = (
        tile[name].to_numpy() for name in columns
    )
    token_lists = tile["tokens"].combine_chunks()
    token_counts = list_sizes(token_lists)
    starts = sizes_to_offsets(token_counts)[:-1]
    unique_tokens, tokens = np.unique(
        token_lists.flatten().to_numpy(), return_inverse=True
    )

    build_rows = np.flatnonzero(block == right)
    prefix_tokens = tokens[
        concat_ranges(starts[build_rows], prefix_lengths[build_rows])
    ]
    postings = np.repeat(build_rows, prefix_lengths[build_rows])[
        np.argsort(prefix_tokens)
    ]
    posting_counts = np.bincount(prefix_tokens, minlength=len(unique_tokens))
    posting_offsets = sizes_to_offsets(posting_counts)

    components = np.arange(len(ids))
    in_probe = np.zeros(len(unique_tokens), np.int64)
    links = [np.empty((2, 0), np.int64)]
    for probe in np.flatnonzero(block == left):
        probe_tokens = tokens[starts[probe] : starts[probe] + token_counts[probe]]
        prefix = probe_tokens[: prefix_lengths[probe]]
        hits = postings[concat_ranges(posting_offsets[prefix], posting_counts[prefix])]
        candidates = np.flatnonzero(
            (
                np.bincount(hits, minlength=len(ids))
                >= np.minimum(min_matches, min_matches[probe])
            )
            & _meets_threshold(
                threshold, np.minimum(sizes, sizes[probe]), sizes + sizes[probe]
            )
            & ((left != right) | (ids > ids[probe]))
            & (components != components[probe])
        )
        in_probe[probe_tokens] = 1
        overlap = sum_by_group(
            in_probe[
                tokens[concat_ranges(starts[candidates], token_counts[candidates])]
            ],
            token_counts[candidates],
        )
        in_probe[probe_tokens] = 0
        linked = candidates[
            _meets_threshold(threshold, overlap, sizes[candidates] + sizes[probe])
        ]
        if not every_link and len(linked):
            merged_components, first_indices = np.unique(
                components[linked], return_index=True
            )
            linked = linked[first_indices]
            components[np.isin(components, merged_components)] = components[probe]
        links.append(np.stack([np.full(len(linked), ids[probe]), ids[linked]]))
    return pa.table(list(np.concatenate(links, axis=1)), names=["a", "b"])
