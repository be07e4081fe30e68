"""Exact token counts using a two-tier map-side lookup.

BPE never merges across pre-tokens, so a text's count is the sum of its pre-tokens' encoded lengths.
The lengths of frequent pre-tokens are broadcast in a compact hash table. The rest are encoded
locally and cached per worker. No pre-token is ever shuffled.
"""

from collections import Counter
from collections.abc import Container, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import Model

from spokewise.llm.arrays import HashIndex, sum_by_group, hash_strings, list_sizes
from spokewise.llm.tasks import (
    Columns,
    WorkerCache,
    fields,
    limit_arrow_batch_size,
    broadcast_model,
    make_text_udf,
    text_of,
    with_derived_columns,
)
from spokewise.llm.tokenizer_files import PreTokenizer, to_symbols

_SAMPLE_TASKS = 6


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    table_size: int = 2**18,
    sample_size: int = 20_000,
    cache_size: int = 2**18,
) -> DataFrame:
    """Add `n_tokens`, each text's token count under the `tokenizers` file at `tokenizer_path`.

    No special tokens are added, and there is no truncation or padding. A special token in the text
    counts as one token. Null and empty texts have zero tokens.

    The lookup table holds the `table_size` most frequent pre-tokens in a random sample of about
    `sample_size` documents, and each worker caches up to `cache_size` more. These three settings
    affect only speed and memory.
    """
    spark = docs.sparkSession
    encoder = broadcast_model(
        spark, _Encoder(Tokenizer.from_file(tokenizer_path), cache_size)
    )
    texts = docs.select(text_of(text_col).alias("text"))
    length_table = broadcast_model(
        spark, _build_length_table(texts, encoder, table_size, sample_size)
    )

    def count_batch_tokens(batch: pa.Array) -> Columns:
        index, known_lengths = length_table.value
        split = encoder.value.pre_tokenizer.split
        pieces = pa.array(
            [split(text) for text in batch.to_pylist()], pa.list_(pa.string())
        )
        dict_encoded = pieces.flatten().dictionary_encode()
        table_indices = index.find(hash_strings(dict_encoded.dictionary))
        lengths = known_lengths[table_indices].astype(np.int64)
        table_misses = dict_encoded.dictionary.filter(table_indices < 0).to_pylist()
        lengths[table_indices < 0] = list(
            map(encoder.value.lengths.__getitem__, table_misses)
        )
        return {
            "n_tokens": sum_by_group(
                lengths[dict_encoded.indices.to_numpy()], list_sizes(pieces)
            )
        }

    counts = make_text_udf(count_batch_tokens, "n_tokens bigint")(text_of(text_col))
    return with_derived_columns(docs, counts, fields("n_tokens"))


class _Encoder:
    """Per-worker pre-tokenizer and cache of encoded pre-token lengths."""

    def __init__(self, tokenizer: Tokenizer, cache_size: int):
        self.pre_tokenizer = PreTokenizer(tokenizer)
        self.length = partial(
            _count_tokens, tokenizer.model, self.pre_tokenizer.special_ids
        )
        self.lengths = WorkerCache(self.length, cache_size)


def _count_tokens(model: Model, special: Container[str], piece: str) -> int:
    return 1 if piece in special else len(model.tokenize(to_symbols(piece)))


def _build_length_table(
    texts: DataFrame, encoder: Broadcast, table_size: int, sample_size: int
) -> tuple[HashIndex, np.ndarray]:
    """Build the lookup table of encoded lengths for frequent pre-tokens.

    A fixed number of tasks each emit at most `table_size` hashed candidates.
    """

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(encoder.value.pre_tokenizer.split(text))
        pieces = [piece for piece, count in counts.most_common(table_size) if count > 1]
        yield pa.record_batch(
            {
                "key": hash_strings(pa.array(pieces, pa.string())).view(np.int64),
                "length": pa.array(map(encoder.value.length, pieces), pa.int32()),
                "count": pa.array(map(counts.get, pieces), pa.int64()),
            }
        )

    limit_arrow_batch_size(texts.sparkSession)
    # In a small corpus, a 10% sample is enough to find the frequent pre-tokens.
    sample = texts.sample(min(0.1, sample_size / max(texts.count(), 1)), seed=0)
    candidates = (
        sample.repartition(_SAMPLE_TASKS)
        .mapInArrow(emit_candidates, "key bigint, length int, count bigint")
        .toArrow()
    )
    totals = candidates.group_by(["key", "length"]).aggregate([("count", "sum")])
    most_frequent = totals.sort_by([("count_sum", "descending")])[:table_size]
    index = HashIndex(most_frequent["key"].to_numpy().view(np.uint64))
    return index, np.append(most_frequent["length"].to_numpy(), np.int32(0))
