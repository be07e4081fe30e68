"""Test the pipeline end to end on a synthetic corpus with one bad record per stage."""

from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spokewise.llm.queries import ENCODING_TOKENIZER
from spokewise.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import replace_random_words, generate_words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, _work int"


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows, benchmark_rows):
        document_rows = [
            (doc_id, text, lang, None, len(text or ""), 1, 2)
            for doc_id, text, lang in rows
        ]
        spark.createDataFrame(document_rows, DOCUMENT_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = spark.createDataFrame(
            benchmark_rows, "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_each_stage_removes_bad_data_and_preserves_clean_documents(run):
    rng = Random(9)
    clean_docs = [
        (doc_id, generate_words(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 15)
    ]
    benchmark_words = generate_words(rng, 25)
    unique_words = generate_words(rng, 100)
    bad_docs = [
        (100, clean_docs[0][1], "aa"),
        (101, replace_random_words(rng, clean_docs[2][1], 2), "aa"),
        (102, unique_words[:40] + clean_docs[4][1][30:85] + unique_words[40:], None),
        (103, generate_words(rng, 80) + benchmark_words[3:15], "aa"),
        (104, ["12", "34"], "aa"),
    ]
    rows = [
        (doc_id, " ".join(words), lang)
        for doc_id, words, lang in [*clean_docs, *bad_docs, clean_docs[5]]
    ]
    actual = run(
        [*rows, (105, None, None), (106, "", "bb")], [(1, " ".join(benchmark_words))]
    ).collect()

    expected = [row[:2] for row in rows[:30]] + [(102, " ".join(unique_words))]
    assert sorted((row.doc_id, row.text) for row in actual) == expected
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(ENCODING_TOKENIZER))
    for row in actual:
        assert (row.n_chars, row.score, row["_work"]) == (len(row.text), 1, 2)
        assert row.token_ids == tokenizer.encode(row.text).ids


def test_empty_input_returns_no_rows(run):
    result_df = run([], [])
    assert result_df.isEmpty() and result_df.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "decoded_text",
    ]
