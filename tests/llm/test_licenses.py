"""Test the license scan against a brute-force comparison of every passage and template."""

import random
import re
import textwrap
from itertools import combinations

import pytest

from tests.comparing import collect_records
from tests.llm.corpus import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    table,
    text,
    collect_tuples,
    with_clashes,
)
from tickledger.llm import license_texts
from tickledger.llm.license_texts import TEMPLATES, LicenseTemplate
from tickledger.llm.licenses import scan_licenses


def bigrams(passage):
    words = re.findall(r"[^\W_]+", passage.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


def test_detects_notices_at_any_position(spark):
    commented_header = "\n".join(
        f"# {line}" for line in license_texts.APACHE_HEADER.splitlines()
    )
    expected = {
        f"{text(1, 50_000)}\nReleased under the MIT Licence.": ["MIT"],
        f"{text(2, 30)}. LICENSED UNDER CC BY-NC 4.0. {text(3, 30)}": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        f"{commented_header}\n\n{text(4, 500)}": ["Apache-2.0"],
        f"Copyright Nobody\n{license_texts.BSD_3_CLAUSE}": ["BSD-3-Clause"],
        license_texts.BSD_2_CLAUSE: ["BSD-2-Clause"],
        "SPDX-License-Identifier: MIT\nReleased under the ISC License": ["ISC", "MIT"],
        "Her licence was released under the doormat, all rights and wrongs aside.": [],
        text(5, 100): [],
        "": [],
        None: [],
    }
    rows = [*enumerate(expected), (None, ""), (None, "")]
    actual = collect_records(
        scan_licenses(with_clashes(table(spark, TEXT_SCHEMA, rows), "license", "dice"))
    )
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert row["licenses"] == expected[row["text"]]
        assert row["license"] == min(row["licenses"], default=None)
        assert row["passage"] is None or row["passage"] in row["text"]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng, passages = random.Random(0), []
    for template in TEMPLATES * 2:
        words = re.findall(r"\w+", template.text)
        start = rng.randrange(len(words))
        size = rng.randint(0, len(words) // 2)
        words[start : start + size] = ["zz"] * rng.randint(0, 2)
        passages.append(" ".join(words))
    template_bigrams = [
        (key, bigrams(template_text)) for key, template_text in TEMPLATES
    ]
    scanned_df = scan_licenses(
        table(spark, TEXT_SCHEMA, list(enumerate(passages))), threshold=threshold
    )
    for passage, *match in collect_tuples(scanned_df, "text", "license", "dice"):
        candidate = bigrams(passage)
        neg_dice, key = min(
            (-2 * len(candidate & reference) / (len(candidate) + len(reference)), key)
            for key, reference in template_bigrams
        )
        assert match == ([key, -neg_dice] if -neg_dice >= threshold else [None, None])


def test_detects_every_full_template_inside_long_document(spark):
    prefix, suffix = text(1, 300), text(2, 300)
    wrapper = textwrap.TextWrapper(40, break_long_words=False)
    cases = [
        (key, f"{prefix}{separator}{notice}{separator}{suffix}")
        for key, template_text in TEMPLATES
        if "\n" in template_text
        for notice in (
            template_text.strip(),
            wrapper.fill(template_text),
            " ".join(template_text.split()),
        )
        for separator in ("\n\n", "\n", ". ")
    ]
    scanned_df = scan_licenses(table(spark, "expected string, text string", cases))
    actual = collect_records(scanned_df)
    assert len(actual) == len(cases)
    for row in actual:
        assert (row["licenses"], row["dice"]) == ([row["expected"]], 1.0)
        assert row["passage"] in row["text"]


def test_detects_all_licenses_despite_adjacent_notices_and_repeated_lines(spark):
    bsd_text = license_texts.BSD_2_CLAUSE
    rights_reserved_id = "LicenseRef-All-Rights-Reserved"
    expected = {
        bsd_text + license_texts.MIT.strip(): ["BSD-2-Clause", "MIT"],
        bsd_text + "Also released under\nthe ISC License": ["BSD-2-Clause", "ISC"],
        bsd_text.replace("\n\n", "\n" + "All rights reserved.\n" * 700): [
            "BSD-2-Clause",
            rights_reserved_id,
        ],
        "\n\n".join(license_texts.BSD_3_CLAUSE.split()): ["BSD-3-Clause"],
    }
    rows = [
        (doc_id, f"{text(1, 300)}\n{notice}\n{text(2, 300)}")
        for doc_id, notice in enumerate(expected)
    ]
    actual = collect_tuples(
        scan_licenses(table(spark, TEXT_SCHEMA, rows)), "doc_id", "licenses"
    )
    assert sorted(actual) == list(enumerate(expected.values()))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_best_score_matches_brute_force_over_all_line_spans(spark, threshold):
    # The corrupted notices are synthetic test data.
    rng, documents = random.Random(1), []
    for template in (*TEMPLATES[:18], *TEMPLATES[18::9]):
        lines = textwrap.wrap(
            " ".join(re.findall(r"\w+", template.text)), rng.randint(20, 70)
        )
        for _ in range(rng.randint(1, 4)):
            i, noise = rng.randrange(len(lines)), text(len(lines), rng.randint(0, 20))
            lines[i : i + rng.randint(0, 1)] = [rng.choice([noise, rng.choice(lines)])]
        documents.append([text(1, 200), *lines, "of the", text(2, 5)])
    template_bigrams = [bigrams(template_text) for _, template_text in TEMPLATES]
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(documents)]
    scanned_df = scan_licenses(table(spark, TEXT_SCHEMA, rows), threshold=threshold)
    for i, dice in collect_tuples(scanned_df, "doc_id", "dice"):
        lines = documents[i]
        span_bigrams = (
            bigrams(" ".join(lines[a:b]))
            for a, b in combinations(range(len(lines) + 1), 2)
        )
        best_dice = max(
            2 * len(candidate & reference) / (len(candidate) + len(reference))
            for candidate in span_bigrams
            for reference in template_bigrams
        )
        assert dice == (best_dice if best_dice >= threshold else None)


def test_dice_threshold_is_inclusive_at_size_bound(spark):
    rows = [(1, "aa bb cc"), (2, "aa bb")]
    scanned_df = scan_licenses(
        table(spark, TEXT_SCHEMA, rows), [LicenseTemplate("own", "aa bb cc dd")]
    )
    assert sorted(collect_tuples(scanned_df, "doc_id", "dice")) == [(1, 0.8), (2, None)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, TEXT_SCHEMA)).count() == 0
