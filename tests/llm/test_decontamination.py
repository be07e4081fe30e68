"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spokewise.llm import decontamination
from spokewise.llm.decontamination import decontaminate, with_contamination
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    with_edge_case_rows,
)

RANDOM = Random(1)
LONG = generate_words(RANDOM, 30)
OTHER = generate_words(RANDOM, 12, "bb")
ITEMS = [
    (10, " ".join(LONG)),
    (9, " ".join(LONG[5:17])),
    (9, " ".join(LONG[5:17])),
    (2, "Short, ITEM Ü"),
    (None, " ".join(OTHER)),
    (3, "ab"),
    (4, "?!"),
    (5, None),
]
ROWS = with_edge_case_rows(
    [
        " ".join(["é", *LONG[3:20], "and", *LONG[20:]]),
        "-\n".join(LONG[:10]).upper(),
        " ".join(LONG[:9]),
        " ".join(LONG[9:14]),
        "ü first\nshort item Ü then short item ü",
        " ".join([*generate_words(RANDOM, 50_000, "cc"), *OTHER[1:11]]),
    ]
)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(text):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = tokenize(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(words) - size + 1) if item_words else ():
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return words, hit_positions, sorted(map(str, item_ids - {None}))


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("shard_bytes", [10**6, 150], ids=["one shard", "three shards"])
def test_contamination_matches_brute_force(
    spark, benchmark, shard_bytes, without_broadcasts
):
    docs_df = documents(spark, ROWS, "N_HIT", "item_ids")
    actual = with_contamination(docs_df, benchmark, shard_bytes=shard_bytes).collect()
    assert len(actual) == len(ROWS)
    assert_extra_columns_preserved(actual)
    for row in actual:
        words, hit_positions, item_ids = brute_force_matches(row.text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        span_text = " ".join(row.text[start:end] for start, end in row.hit_spans)
        assert tokenize(span_text) == [words[i] for i in sorted(hit_positions)]
        assert tokenize(row.clean_text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or row.clean_text == row.text


def test_saturated_prefilter_does_not_change_results(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BYTES", 1)
    docs_df = documents(spark, ROWS)
    unsharded_df, sharded_df = (
        with_contamination(docs_df, benchmark, shard_bytes=n) for n in (10**6, 150)
    )
    assert sharded_df.dtypes == unsharded_df.dtypes
    assert sorted(sharded_df.collect(), key=str) == sorted(
        unsharded_df.collect(), key=str
    )


def test_scans_corpus_twice_regardless_of_shard_count(spark, benchmark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    schema = "doc_id long, text string"
    docs_df = (
        spark.createDataFrame(ROWS, schema).coalesce(2).mapInArrow(count_rows, schema)
    )
    actual = decontaminate(docs_df, benchmark, shard_bytes=50).collect()
    expected = [row for row in ROWS if not brute_force_matches(row[1])[1]]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert rows_read.value == 2 * len(ROWS)


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs_df = documents(
        spark, [(1, "Before short item Ü\nafter"), (2, "short item"), (3, None)]
    )
    filtered_df, redacted_df = (
        decontaminate(docs_df, benchmark, mode) for mode in ("documents", "spans")
    )
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [2, 3]
    assert [row.text for row in redacted_df.collect()] == [
        "Before\nafter",
        "short item",
        None,
    ]
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    def make_constant_hasher(_):
        return lambda starts, lengths: np.ones(len(starts), np.uint64)

    monkeypatch.setattr(decontamination, "RunHasher", make_constant_hasher)
    window_index = decontamination._WindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a", "b"]}), 10
    )
    actual = window_index.scan(
        pa.array(["c b c"]), pa.array([None], pa.list_(pa.int64()))
    )
    assert (actual["item_ids"], actual["cut_text"]) == ([["2"]], ["c c"])


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert with_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        with_contamination(documents(spark, []), benchmark, shard_bytes=150).collect()
        == []
    )
    assert decontaminate(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )
