"""Test substring deduplication against a sequential reference implementation."""

import re
from collections import Counter
from random import Random

import pytest

from corpus_pipeline import cut_repeated_passages
from spokewise.llm import exchange
from spokewise.llm.queries import deduplicate_texts
from spokewise.llm.substring_dedup import deduplicate_substrings, remove_duplicate_spans
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    with_edge_case_rows,
)


def make_corpus():
    random = Random(4)
    passage = generate_words(random, 120, "bb")
    lines = [
        " ".join(generate_words(random, word_count))
        for word_count in (3, 19, 20, 35, 50, 70)
    ]
    texts = []
    for _ in range(40):
        start = random.randrange(60)
        excerpt = passage[start : start + random.choice([0, 49, 50, 51, 60])]
        body = " ".join(
            [
                *generate_words(random, 9, "cc"),
                *excerpt,
                *generate_words(random, 9, "cc"),
            ]
        )
        shared_lines = [
            random.choice([line, line.upper()]) for line in random.choices(lines, k=2)
        ]
        texts.append(
            random.choice(["\n", "\r\n", "\n \n"]).join(
                random.sample([body, *shared_lines], 3)
            )
        )
    return with_edge_case_rows(
        [*texts, texts[5], " ".join([*generate_words(random, 30_000), *passage])]
    )


ROWS = make_corpus()


def deduplicate_sequentially(separator, min_words, passage_words):
    """Return the removed and retained words for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in ROWS if row[0] is not None}):
        words, units, removed_positions = [], [], set()
        for block in re.split(separator, (text or "").encode()):
            if len(block.split()) >= min_words:
                units.append((len(words), len(block.split())))
            words += block.split()
        if passage_words:
            units += [
                (start, passage_words)
                for start in range(len(words) - passage_words + 1)
            ]
        for start, size in sorted(set(units)):
            unit = b" ".join(words[start : start + size]).lower()
            if unit in seen:
                removed_positions.update(range(start, start + size))
            seen.add(unit)
        retained = [word for i, word in enumerate(words) if i not in removed_positions]
        results[doc_id] = [words[i] for i in sorted(removed_positions)], retained
    return results


@pytest.mark.parametrize(
    ("unit", "separator", "min_words", "passage_words"),
    [
        ("line", rb"\n", 20, 50),
        ("line", rb"\n", 1, None),
        ("paragraph", rb"\n\s*\n", 1, 60),
    ],
)
def test_keeps_only_first_occurrence(
    spark, monkeypatch, without_broadcasts, unit, separator, min_words, passage_words
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 4)
    docs = documents(spark, Random(0).sample(ROWS, len(ROWS)), "removed_spans")
    actual = remove_duplicate_spans(docs, unit, min_words, passage_words).collect()
    expected = deduplicate_sequentially(separator, min_words, passage_words)
    originals = dict(ROWS)
    assert len(actual) == len(ROWS)
    assert_extra_columns_preserved(actual)
    for row in actual:
        original = originals[row.doc_id]
        removed, retained = expected.get(row.doc_id, ([], None))
        span_text = " ".join(original[start:end] for start, end in row.removed_spans)
        assert (span_text.encode().split(), row.n_removed_words) == (
            removed,
            len(removed),
        )
        assert (
            row.text.encode().split() == retained if removed else row.text == original
        )


def test_preserves_line_breaks_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b\nc d e"),
        (2, "x\nA  b\ny c d e\nz"),
        (3, "c d e\n"),
        (4, ""),
        (5, None),
    ]
    docs = spark.createDataFrame(
        [(*row, -1) for row in rows], "doc_id int, text string, size long"
    )
    deduplicated = deduplicate_substrings(
        docs, min_unit_words=1, passage_words=3, length_col="size"
    )
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(deduplicated.collect()) == [
        (*rows[0], -1),
        (2, "x\ny\nz", 5),
        (4, "", -1),
        (5, None, -1),
    ]


@pytest.mark.parametrize("job", ["query", "stage"])
def test_jobs_remove_short_boilerplate_and_keep_incidental_duplicates(
    spark, tmp_path, job
):
    # These boilerplate lines are synthetic test data.
    boilerplate_counts = {
        "all rights reserved": 2,
        "la " * 18 + "end": 2,
        "read more": 10,
        "menu": 10,
    }
    incidental_counts = {"of course": 9, "yes": 2}
    lines = list(Counter(boilerplate_counts | incidental_counts).elements())
    rows = [(doc_id, f"own{doc_id}\n{line}") for doc_id, line in enumerate(lines)]
    docs = documents(spark, rows)
    if job == "query":
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        actual = deduplicate_texts(spark, str(tmp_path))
    else:
        actual = cut_repeated_passages(spark, docs, str(tmp_path))
    assert sorted(actual.select("doc_id", "text").collect()) == [
        (
            doc_id,
            (
                text
                if line in incidental_counts or doc_id == lines.index(line)
                else f"own{doc_id}"
            ),
        )
        for (doc_id, text), line in zip(rows, lines)
    ]


@pytest.mark.parametrize(
    ("fan_out", "passage_words"), [(4096, None), (2, None), (4096, 1)]
)
def test_short_lines_are_counted_exactly_across_batches(
    spark, monkeypatch, fan_out, passage_words
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    counts = Counter({f"w{i}": 1 + i % 7 for i in range(70)} | {"hot": 120})
    lines = Random(5).sample(list(counts.elements()), counts.total())
    rows = [
        (doc_id, "\n".join(lines[doc_id : doc_id + 8]))
        for doc_id in range(0, len(lines), 8)
    ]
    docs = documents(spark, Random(6).sample(rows * 2, 2 * len(rows)))
    actual = remove_duplicate_spans(
        docs, passage_words=passage_words, min_short_count=4
    ).collect()
    exempt_lines = (
        set() if passage_words else {line for line in counts if counts[line] < 4}
    )
    assert len(actual) == 2 * len(rows)
    for row in actual:
        doc_lines = enumerate(lines[row.doc_id : row.doc_id + 8], row.doc_id)
        expected = [
            line
            for i, line in doc_lines
            if line in exempt_lines or i == lines.index(line)
        ]
        assert row.text.split() == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
