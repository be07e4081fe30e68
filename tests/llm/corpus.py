"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

SYLLABLES = {
    "aa": "ka ki ko ta to na ni mu".split(),
    "bb": "sch ber ung ei lich tz üb".split(),
    "cc": "да ни ко ст во ре ль".split(),
}

# Edge cases such as null and blank text, unusual Unicode, special tokens and very long input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 345 !!!",
    "It's  they'LL 'sup don't\n\n  x\u00a0y \u2003z\x1c\x85 ",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ß ﬁ e\u0301 Å ½ ²",
    "日本語のテキスト 🙂👩\u200d👩\u200d👧 \x00 \ufffd",
    "a<|endoftext|> b <|startoftext|><|ENDOFTEXT|><|endoftext",
    "new \u0558x \U00011de0\ua7cb \u1c89 a\u1ac0\u0316",
    "z" * 3000,
    "ab " * 4000,
]


def generate_words(rng: Random, num_words: int, language: str = "aa") -> list[str]:
    """Generate `num_words` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"x{rng.randrange(10**6)}"
    return edited_words


def documents(spark, rows, *conflicting_columns: str):
    """Build a (doc_id, text) DataFrame with extra columns that may collide with operator columns."""
    extra_columns = dict.fromkeys(
        ["id", "key", "value", "row", "_work", "_result", "a.b", *conflicting_columns]
    )
    extra_schema = ", ".join(f"`{column}` string" for column in extra_columns)
    padded_rows = [(*row, *["kept"] * len(extra_columns)) for row in rows]
    return spark.createDataFrame(
        padded_rows, f"doc_id bigint, text string, {extra_schema}"
    ).coalesce(3)


def assert_extra_columns_preserved(rows):
    """Assert that the default extra columns added by `documents` are unchanged."""
    extra_columns = "id", "key", "value", "row", "_work", "_result", "a.b"
    assert {row[column] for row in rows for column in extra_columns} == {"kept"}


def with_edge_case_rows(texts):
    """Return (id, text) rows for `texts` and `EDGE_CASE_TEXTS`, plus a duplicate and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-2))
    return [*rows, rows[1], (None, rows[0][1])]
