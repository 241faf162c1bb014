"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tests.comparing import collect_records
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, generate_words, table, text, collect_tuples
from tickledger.llm.jaccard import drop_near_duplicates, jaccard_components

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(content, width):
    words = corpus.split_words((content or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_jaccard_groups(rows, width, percent):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], width) for row in rows]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    components = corpus.brute_force_components(ids, is_linked)
    return [
        (doc_id, len(shingle_set), *component)
        for doc_id, shingle_set, component in zip(ids, shingle_sets, components)
    ]


def apply_random_edits(seed, words, n_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    ("width", "percent", "cell_sets"), [(4, 85, 7), (5, 80, 1024), (1, 50, 20)]
)
def test_links_and_components_match_brute_force(spread, width, percent, cell_sets):
    texts = [apply_random_edits(i, generate_words(1, 120), i % 5) for i in range(90)]
    texts += [
        apply_random_edits(i, generate_words(2 + i % 20, 60), i % 3) for i in range(60)
    ]
    texts += [f"{text(50, 40)} {text(100 + i, i)}" for i in range(25)]
    texts += [make_numbered_text(3 * i, 3 * i + 50) for i in range(20)]
    texts += [apply_random_edits(i, generate_words(60, 30_000), 200) for i in range(2)]
    texts += [text(70, 30)] * 40 + [text(70, 30).upper(), "É b", "é b", "é\tB", "é b c"]
    texts += [None, None, "", "", " \n", "la " * 50, "la " * 9]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, start=-10),
        (None, text(70, 30)),
        *[(999, text(80, 9))] * 2,
    ]
    components_df = jaccard_components(
        table(spread, TEXT_SCHEMA, rows),
        width,
        percent / 100,
        block_bytes=30_000,
        cell_sets=cell_sets,
    )
    assert Counter(collect_tuples(components_df, *COLUMNS)) == Counter(
        brute_force_jaccard_groups(rows, width, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, make_numbered_text(0, 23)),
        (2, make_numbered_text(0, 20)),
        (3, make_numbered_text(50, 73)),
        (4, make_numbered_text(50, 69)),
    ]
    actual = collect_tuples(
        jaccard_components(table(spark, TEXT_SCHEMA, rows), 4, 0.85), *COLUMNS
    )
    assert sorted(actual) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 20, 3, 0),
        (4, 16, 4, 0),
    ]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (5, text(1, 100)),
        (3, text(1, 99)),
        (3, text(1, 99)),
        (7, None),
        (8, ""),
        (None, "a"),
    ]
    docs = corpus.with_clashes(table(spark, TEXT_SCHEMA, rows), "component_id")
    deduped_df = drop_near_duplicates(docs)
    actual = collect_records(deduped_df)
    assert Counter(row["doc_id"] for row in actual) == Counter([3, 7, 8, None])
    assert deduped_df.columns == docs.columns and corpus.preserves_conflicting_columns(
        actual
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(table(spark, TEXT_SCHEMA)).count() == 0
