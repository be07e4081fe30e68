"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Each pre-token is a doubly linked list of symbols, and a priority queue orders merges of adjacent
symbols by rank. Entries invalidated by an earlier merge are skipped when popped, so a pre-token of
n bytes takes O(n log n) steps. Decoding concatenates the vocabulary's token strings.
"""

import json
from array import array
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokewise.llm.arrays import (
    to_list_array,
    sum_by_group,
    list_sizes,
    sizes_to_offsets,
)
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
from spokewise.llm.tokenizer_files import BYTE_SYMBOLS, PreTokenizer, from_symbols

CACHE_SIZE = 340_000

_NO_SYMBOL = -1


def with_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    cache_size: int = CACHE_SIZE,
) -> DataFrame:
    """Encode each text with the given `tokenizers` file, adding `token_ids` and `n_tokens`.

    No special tokens are added and there is no truncation or padding. A special token in the text
    maps to its own id. Null and empty texts yield no ids. Merges of equal rank are applied left to
    right. Each worker caches the ids of up to `cache_size` pre-tokens.
    """
    encoder = broadcast_model(
        docs.sparkSession, Encoder(Tokenizer.from_file(tokenizer_path), cache_size)
    )

    def encode(texts: pa.Array) -> Columns:
        return {"ids": encoder.value.encode(texts.to_pylist())}

    def build_columns(encoded: Column) -> dict[str, Column]:
        return {
            "token_ids": encoded["ids"],
            "n_tokens": F.array_size(encoded["ids"]).cast("long"),
        }

    return with_derived_columns(
        docs, make_text_udf(encode, "ids array<int>")(text_of(text_col)), build_columns
    )


def with_decoded_text(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into `decoded_text`, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8
    sequences become the replacement character.
    """
    limit_arrow_batch_size(df.sparkSession)
    decoder = broadcast_model(
        df.sparkSession, Decoder(Tokenizer.from_file(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder.value.decode(ids)

    return df.withColumn("decoded_text", decode(ids_col))


def with_round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    cache_size: int = CACHE_SIZE,
) -> DataFrame:
    """Combine `with_token_ids` and `with_decoded_text` to avoid a second Python worker per task."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    codec = broadcast_model(
        docs.sparkSession, (Encoder(tokenizer, cache_size), Decoder(tokenizer))
    )

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoder, decoder = codec.value
        ids = encoder.encode(texts.to_pylist())
        return {
            "token_ids": ids,
            "n_tokens": list_sizes(ids),
            "decoded_text": decoder.decode(ids),
        }

    round_trip_udf = make_text_udf(
        encode_and_decode, "token_ids array<int>, n_tokens long, decoded_text string"
    )
    build_columns = fields("token_ids", "n_tokens", "decoded_text")
    return with_derived_columns(docs, round_trip_udf(text_of(text_col)), build_columns)


def ids_digest(ids_col: str) -> Column:
    """Return the SHA-256 hex digest of each list of ids, serialised as little-endian uint32."""

    @F.arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        bounds = pairwise(sizes_to_offsets(list_sizes(id_lists)).tolist())
        return pa.array(
            [sha256(ids[start:end]).hexdigest() for start, end in bounds], pa.string()
        )

    return digest(ids_col)


class Encoder:
    """Encodes texts as token ids, caching the result for each pre-token."""

    def __init__(self, tokenizer: Tokenizer, cache_size: int):
        self._pre_tokenizer = PreTokenizer(tokenizer)
        merges = _MergeTable(tokenizer, self._pre_tokenizer.special_ids)
        self._packed_ids = WorkerCache(merges.packed_ids, cache_size)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        get_packed_ids = self._packed_ids.__getitem__
        split = self._pre_tokenizer.split
        buffers = [b"".join(map(get_packed_ids, split(text))) for text in texts]
        sizes = np.array([len(buffer) // 4 for buffer in buffers])
        return to_list_array(np.frombuffer(b"".join(buffers), np.int32), sizes)


class _MergeTable:
    """A vocabulary's BPE merge rules, indexed by rank."""

    def __init__(self, tokenizer: Tokenizer, special_ids: dict[str, int]):
        self._special_ids = special_ids
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        options = "dropout", "continuing_subword_prefix", "ignore_merges"
        required_tokens = {
            symbol + end for symbol in BYTE_SYMBOLS for end in ("", suffix)
        }
        if (
            any(model[option] for option in options)
            or not required_tokens <= vocab.keys()
        ):
            raise ValueError(
                f"the vocabulary must hold every byte, and set none of {options}"
            )
        self._inner_ids = [vocab[symbol] for symbol in BYTE_SYMBOLS]
        self._final_ids = [vocab[symbol + suffix] for symbol in BYTE_SYMBOLS]
        self._ranks = {
            (vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])
        }
        self._merged_ids = [vocab[a + b] for a, b in model["merges"]]

    def packed_ids(self, pre_token: str) -> bytes:
        """Return the token ids of a pre-token, packed as 32-bit integers."""
        special_id = self._special_ids.get(pre_token)
        return array(
            "i", self._merge(pre_token.encode()) if special_id is None else [special_id]
        ).tobytes()

    def _merge(self, pre_token: bytes) -> list[int]:
        get_rank, size = self._ranks.get, len(pre_token)
        symbols = [self._inner_ids[byte] for byte in pre_token]
        # One sentinel terminates both ends of the list: it is at index `size` and also at -1.
        symbols[-1:] = self._final_ids[pre_token[-1]], _NO_SYMBOL
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = map(get_rank, pairwise(symbols))
        queue = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            symbols[pos] = merged_id = self._merged_ids[rank]
            symbols[second_pos] = _NO_SYMBOL
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], merged_id))) is not None:
                heappush(queue, (rank, left))
            if (rank := get_rank((merged_id, symbols[right]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class Decoder:
    """Decodes token ids to text. Tokens are joined with spaces if the tokenizer has no decoder."""

    def __init__(self, tokenizer: Tokenizer):
        decoder_type = (json.loads(tokenizer.to_str())["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        to_bytes = from_symbols if decoder_type else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        # The last entry is a null sentinel for out-of-vocabulary ids.
        self._entries = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._separator = b"" if decoder_type else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sizes = list_sizes(id_lists)
        oov_index = len(self._entries) - 1
        tokens = self._entries.take(
            np.where((ids < 0) | (ids > oov_index), oov_index, ids)
        )
        if tokens.null_count:
            sizes = sum_by_group(tokens.is_valid().cast(pa.int64()).to_numpy(), sizes)
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(tokens, sizes), self._separator
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())
