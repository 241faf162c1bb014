"""Tests for URL rules and character n-gram models against hand-computed references."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import collect_records
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_words,
    table,
    collect_tuples,
    with_clashes,
)
from tickledger.llm import frames, urls
from tickledger.llm.frames import stored
from tickledger.llm.queries import URL_RULES
from tickledger.llm.urls import ALLOW, BLOCK, Rule, filter_urls

PAGE_SCHEMA = "page_id long, url string"

# All URLs here are synthetic.
MATCHED_URLS = {
    "https://A.Example.COM/en/1?x#y": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "x://net/fr/a\nb://c/": ("net", "/fr/a\nb://c/", "net/fr/", BLOCK),
    "http://a.net/es/"
    + "é" * 50_000: ("a.net", "/es/" + "é" * 50_000, "net/es/", BLOCK),
}
UNMATCHED_URLS = {
    "http://example.com?/en/": ("example.com", ""),
    "http://É.com:80/": ("É.com:80", "/"),
    "http://a.net/es": ("a.net", "/es"),
    "example.com/en/🙂": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def test_longest_matching_rule_takes_precedence(spread):
    rows = [*enumerate([*MATCHED_URLS, *UNMATCHED_URLS]), (None, ""), (None, "")]
    actual = collect_records(
        filter_urls(
            with_clashes(table(spread, PAGE_SCHEMA, rows), "host", "rule"), URL_RULES
        )
    )
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        predicted_verdict = BLOCK if row["block_probability"] > 0.5 else ALLOW
        expected = MATCHED_URLS.get(row["url"]) or (
            *UNMATCHED_URLS[row["url"]],
            None,
            predicted_verdict,
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected


def test_model_generalises_from_matched_to_unmatched_urls(spark):
    def generate_urls(seed, lang, tld):
        host_page_pairs = zip(
            generate_words(seed, 200, lang), generate_words(seed + 1, 200, lang)
        )
        return [f"http://{host}.{tld}/{page}" for host, page in host_page_pairs]

    matched = generate_urls(0, "aa", "good") + generate_urls(2, "bb", "bad")
    unmatched = {
        ALLOW: generate_urls(4, "aa", "xyz"),
        BLOCK: generate_urls(6, "bb", "xyz"),
    }
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        list(enumerate(matched + unmatched[ALLOW] + unmatched[BLOCK])),
    )
    classified_df = filter_urls(pages_df, [Rule(ALLOW, "good"), Rule(BLOCK, "bad")])
    verdicts = dict(collect_tuples(classified_df, "url", "verdict"))
    for verdict, held_out in unmatched.items():
        assert np.mean([verdicts[url] == verdict for url in held_out]) > 0.9


def test_scores_match_reference_witten_bell_smoothing(spark):
    rows = [
        ("abab", ALLOW),
        ("abc🙂", ALLOW),
        ("bca", BLOCK),
        ("ccab", BLOCK),
        ("abz", None),
    ]

    def extract_trigrams(url):
        padded = f"\x02\x02{url}\x03"
        return [padded[i : i + 3] for i in range(len(url) + 1)]

    def log_likelihood(trigram, verdict):
        counts_by_context = defaultdict(Counter)
        for observed in (
            observed
            for url, label in rows
            if label == verdict
            for observed in extract_trigrams(url)
        ):
            for start in range(3):
                counts_by_context[observed[start:2]][observed[2]] += 1
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[trigram[start:2]] for start in (2, 1, 0))
        ):
            probability = (counts[trigram[2]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    schema = "url string, verdict string, url_no long, calibrates boolean"
    urls_df = table(spark, schema, [(*row, i, False) for i, row in enumerate(rows)])
    for url, score in collect_tuples(
        urls._score_urls(stored(urls_df), 2, stored), "url", "score"
    ):
        log_ratios = [
            log_likelihood(trigram, BLOCK) - log_likelihood(trigram, ALLOW)
            for trigram in extract_trigrams(url)
        ]
        assert score == pytest.approx(np.mean(log_ratios), abs=1e-5)


def test_does_not_broadcast_urls_or_ngrams_even_for_small_files(
    spark, monkeypatch, capsys
):
    def execute_and_explain(df):
        df.collect()
        df.explain()
        return df

    for module in (frames, urls):
        monkeypatch.setattr(
            module, "stored", lambda df, *path: stored(execute_and_explain(df), *path)
        )
    # These synthetic URLs compress to tiny files, but each explodes into over 1,000 n-grams.
    rows = [
        (i, f"http://a.{('com', 'net')[i % 2]}/es/{i}" + "/ab" * 400)
        for i in range(100)
    ]
    classified_df = execute_and_explain(
        filter_urls(stored(table(spark, PAGE_SCHEMA, rows)), URL_RULES)
    )
    plans = capsys.readouterr().out
    assert "Generate explode" in plans and "Join" in plans
    assert "BroadcastExchange" not in plans
    assert sorted(collect_tuples(classified_df, "page_id", "url")) == rows


def test_platt_scaling_recovers_known_parameters():
    bins = []
    for score in np.linspace(-2, 2, 41).tolist():
        blocked_count = round(10**5 / (1 + math.exp(1 - 3 * score)))
        bins += [(score, True, blocked_count), (score, False, 10**5 - blocked_count)]
    assert urls._fit_platt_scaling(bins) == pytest.approx((3, -1), abs=0.01)


def test_allows_all_urls_when_none_match_a_rule(spark):
    classified_df = filter_urls(table(spark, PAGE_SCHEMA, [(1, "http://a.org/")]), [])
    assert collect_tuples(classified_df, "rule", "verdict", "block_probability") == [
        (None, ALLOW, 0.5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(table(spark, PAGE_SCHEMA), URL_RULES).count() == 0
