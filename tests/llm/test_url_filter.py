"""Test URL filter rules and character-level Markov models. All URLs are synthetic."""

from collections import Counter
from random import Random

import pytest

from spokewise.llm.queries import URL_RULES
from spokewise.llm.url_filter import MarkovModel, Rule, filter_urls

MATCHED_URLS = {
    "https://A.Example.COM/en/x?q=/#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/a\nb://c": ("net", "/es/a\nb://c", "net/es/", "block"),
}
UNMATCHED_URLS = {
    "http://É.com?next=/": ("É.com", ""),
    "http://a.net:80/es/": ("a.net:80", "/es/"),
    "http://telecom/" + "a" * 100_000: ("telecom", "/" + "a" * 100_000),
    "example.com/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def make_pages_df(spark, urls):
    return spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, HOST int, score int"
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    urls = [*MATCHED_URLS, *UNMATCHED_URLS] * 2
    actual = filter_urls(make_pages_df(spark, urls), URL_RULES).collect()
    assert [row.url for row in actual] == urls
    for row in actual:
        model_verdict = "allow" if row.score >= 0.5 else "block"
        expected = MATCHED_URLS.get(row.url) or (
            *UNMATCHED_URLS[row.url],
            None,
            model_verdict,
        )
        assert (row.host, row.path, row.rule, row.verdict) == expected


def test_classifies_unmatched_urls_by_similarity_to_matched_urls(spark):
    random = Random(5)
    topics = {
        True: "library science history garden".split(),
        False: "win4u bet-now xx77 pillz".split(),
    }

    def make_url(allowed, tld):
        host, page = random.choices(topics[allowed], k=2)
        return (
            f"https://{host}{random.randrange(99)}.{tld}/{page}/{random.randrange(999)}"
        )

    matched_urls = [
        make_url(allowed, "test" if allowed else "invalid")
        for allowed in [True, False] * 300
    ]
    unmatched_labels = {
        make_url(allowed, "example"): allowed for allowed in [True, False] * 50
    }
    rules = [Rule("test", "/", allow=True), Rule("invalid", "/", allow=False)]
    actual = (
        filter_urls(make_pages_df(spark, [*matched_urls, *unmatched_labels]), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert {row.url: row.verdict == "allow" for row in actual} == unmatched_labels
    assert all(abs(row.score - unmatched_labels[row.url]) < 0.2 for row in actual)


def test_markov_probabilities_sum_to_one_in_any_context():
    text = "abracadabra"
    ngram_counts = Counter(
        text[start : start + size] for size in (1, 2, 3) for start in range(12 - size)
    )
    model = MarkovModel(ngram_counts)
    for context in ("ab", "zb", "zz"):
        assert sum(
            model.chance(context + chr(code_point)) for code_point in range(256)
        ) == pytest.approx(1)
    assert model.chance("abr") > model.chance("zbr") > model.chance("zzr")


def test_allows_unmatched_urls_without_examples_of_both_classes(spark):
    actual = filter_urls(
        make_pages_df(spark, ["x://a.net/es/", "x://a.org/"]), URL_RULES
    ).collect()
    assert [(row.verdict, row.score) for row in actual] == [
        ("block", 0.5),
        ("allow", 0.5),
    ]
    assert filter_urls(make_pages_df(spark, []), []).collect() == []
