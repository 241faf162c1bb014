"""Tests for the line-quality CRF: brute-force equivalence and held-out accuracy."""

from itertools import product

import numpy as np
import pytest

from tests.comparing import collect_records
from tests.llm.corpus import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    generate_words,
    table,
    text,
    collect_tuples,
    with_clashes,
)
from tickledger.llm.chain_model import ChainModel, Chains
from tickledger.llm.line_quality import fit_quality_model, score_quality

LABEL_SCHEMA = "doc_id long, quality int"


def good(seed, lines=4):
    return "\n".join(
        f"{text(seed * 100 + i, 12 + i % 9).capitalize()}." for i in range(lines)
    )


def junk(seed, lines=4):
    """Generate synthetic, deliberately corrupted text."""
    corrupt = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: "buy",
    ][seed % 3]
    return "\n".join(
        " ".join(map(corrupt, generate_words(seed * 100 + i, 15))) for i in range(lines)
    )


@pytest.fixture(scope="module")
def model(spread):
    documents = [(i, good(i) if i % 2 else junk(i)) for i in range(120)]
    documents += [(200, None), (201, ""), (None, good(1)), (202, junk(1)), documents[0]]
    labels = [(i, i % 2) for i in range(120)]
    labels += [(200, 1), (201, 0), (None, 0), (202, None), (999, 1), labels[0]]
    input_dfs = (
        table(spread, TEXT_SCHEMA, documents),
        table(spread, LABEL_SCHEMA, labels),
    )
    return fit_quality_model(*map(with_clashes, input_dfs), max_documents=100)


def test_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(7, 2))
    params = rng.normal(size=7)
    chains = Chains(features, np.array([4, 0, 1, 2]))
    edges = [(0, 1), (1, 2), (2, 3), (5, 6)]
    labellings = np.array(list(product([0.0, 1.0], repeat=7)))

    def compute_probabilities(weights):
        unary, as_previous, as_next = (features @ weights[:-1].reshape(2, 3)).T
        scores = labellings @ unary
        for a, b in edges:
            scores += labellings[:, b] * as_previous[a] + labellings[:, a] * as_next[b]
            scores += weights[-1] * (labellings[:, a] == labellings[:, b])
        return np.exp(scores) / np.exp(scores).sum()

    crf = ChainModel(params[:-1].reshape(2, 3), params[-1])
    loss, gradient = crf.loss(chains, labellings[77])
    perturbed_losses = [
        -np.log(compute_probabilities(params + step)[77]) for step in 1e-6 * np.eye(7)
    ]
    assert np.allclose(
        crf.marginals(chains), compute_probabilities(params) @ labellings
    )
    assert loss == pytest.approx(-np.log(compute_probabilities(params)[77]))
    assert np.allclose(gradient, (np.array(perturbed_losses) - loss) / 1e-6, atol=1e-4)


def test_classifies_held_out_documents(spark, model):
    rows = [(i, (good if i % 2 else junk)(i, 1 + i % 7)) for i in range(500, 580)]
    rows += [(1, good(9, 3000)), rows[0]]
    actual = collect_records(
        score_quality(with_clashes(table(spark, TEXT_SCHEMA, rows), "score"), model)
    )
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert all((row["score"] >= 0.5) == row["doc_id"] % 2 for row in actual)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    mixed_text = f"{good(900, 6)}\n \n{junk(900, 6)}"
    (actual,) = collect_records(
        score_quality(table(spark, TEXT_SCHEMA, [(1, mixed_text)]), model)
    )
    line_lengths = [len(line) for line in mixed_text.split("\n") if line.strip()]
    assert [score > 0.5 for score in actual["line_scores"]] == [True] * 6 + [False] * 6
    assert actual["score"] == pytest.approx(
        np.average(actual["line_scores"], weights=line_lengths), abs=1e-5
    )


def test_score_is_independent_of_adjacent_documents(spark, model):
    df = table(
        spark, TEXT_SCHEMA, [(i, f"{good(1, 1)} {junk(1, 1)}") for i in range(9)]
    )
    assert len(set(collect_tuples(score_quality(df, model), "score"))) == 1


def test_training_ignores_duplicate_rows(spread):
    documents = [(i, good(i) if i % 2 else junk(i)) for i in range(20)]
    labels_df = table(spread, LABEL_SCHEMA, [(i, i % 2) for i in range(20)])
    held_out_df = table(spread, TEXT_SCHEMA, [(1, good(31)), (2, junk(32))])

    def fit_and_score(rows):
        fitted_model = fit_quality_model(
            table(spread, TEXT_SCHEMA, rows), labels_df, max_lines=100
        )
        return sorted(
            collect_tuples(score_quality(held_out_df, fitted_model), "doc_id", "score")
        )

    assert fit_and_score(documents + documents[:1] * 500) == fit_and_score(documents)


def test_null_and_blank_texts_score_zero(spark, model):
    df = table(spark, TEXT_SCHEMA, [(1, None), (2, ""), (None, " \n\n")])
    assert (
        collect_tuples(score_quality(df, model), "score", "line_scores")
        == [(0.0, [])] * 3
    )


def test_model_fitted_on_empty_input_scores_one_half(spark):
    untrained_model = fit_quality_model(
        table(spark, TEXT_SCHEMA), table(spark, LABEL_SCHEMA)
    )
    assert collect_tuples(
        score_quality(table(spark, TEXT_SCHEMA, [(1, good(1))]), untrained_model),
        "score",
    ) == [(0.5,)]
    assert (
        collect_records(score_quality(table(spark, TEXT_SCHEMA), untrained_model)) == []
    )
