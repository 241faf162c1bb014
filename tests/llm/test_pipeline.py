"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_records
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    table,
    text,
    collect_tuples,
    with_clashes,
    split_words,
)
from tickledger.llm.frames import stored

RESULT_NAMES = (
    "score",
    "lang_pred",
    "n_words",
    "removed",
    "size",
    "taken",
    "epoch",
    "length",
)


def test_each_stage_produces_expected_output(spread):
    clean_texts = {
        doc_id: text(doc_id, 80, "aa" if doc_id % 2 else "bb") for doc_id in range(30)
    }
    passage = " ".join(split_words(clean_texts[3])[10:70])
    texts = clean_texts | {
        40: None,
        41: "",
        42: "12 34",
        43: "漢字文書" * 9,
        44: clean_texts[1],
    }
    texts |= {45: f"{clean_texts[5]} ka", 46: f"{text(46, 70)}\n{passage}", 47: passage}
    texts |= {48: text(48, 20_000), None: text(49, 50)}
    langs = {doc_id: "aa" if doc_id % 2 else "bb" for doc_id in clean_texts}
    sources = {doc_id: "small" for doc_id in range(4)} | {48: "large"}
    rows = [
        (doc_id, content, langs.get(doc_id), sources.get(doc_id), len(content or ""))
        for doc_id, content in texts.items()
    ]
    docs_df = with_clashes(
        table(spread, DOCUMENT_SCHEMA, rows + rows[:1]), *RESULT_NAMES
    )

    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spread, docs_df, ""))
        outputs.append(collect_records(result_df))
        assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
            outputs[-1]
        )
        assert all(row[name] == "extra" for row in outputs[-1] for name in RESULT_NAMES)
        assert all(row["n_chars"] == len(row["text"]) for row in outputs[-1])
        docs_df = result_df
    known_lang_ids, doc_dedup_ids, passage_dedup_ids, mixed_ids = (
        [row["doc_id"] for row in output] for output in outputs
    )
    assert set(texts) - set(known_lang_ids) == {40, 41, 42, 43}
    assert Counter(known_lang_ids) - Counter(doc_dedup_ids) == {0: 1, 44: 1, 45: 1}
    assert set(doc_dedup_ids) - set(passage_dedup_ids) == {47}
    assert {r["doc_id"]: r["text"] for r in outputs[2]} == {
        doc_id: texts[doc_id] for doc_id in passage_dedup_ids
    } | {46: text(46, 70)}
    assert mixed_ids.count(0) == 3
    assert (
        len(
            {
                sum(len(split_words(row["text"])) for row in output)
                for output in outputs[2:]
            }
        )
        == 1
    )

    first_pieces_df = corpus_pipeline.pack_sequences(spread, docs_df, "").where(
        "piece = 0"
    )
    assert Counter(
        doc_id for (doc_id,) in collect_tuples(first_pieces_df, "doc_id")
    ) == Counter(mixed_ids)


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs_df = table(spark, DOCUMENT_SCHEMA, [(1, "abc"), (2, "123"), (3, None)])
    assert collect_tuples(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("stage", "kept"), [(1, [1, 2, 3]), (2, [1, 2, 3]), (3, [3]), (4, [1, 2, 3])]
)
def test_downstream_stage_handles_null_and_empty_texts_in_isolation(spark, stage, kept):
    docs_df = table(spark, DOCUMENT_SCHEMA, [(1, None), (2, ""), (3, "abc")])
    result_df = corpus_pipeline.STAGES[stage][1](spark, docs_df, "")
    assert sorted(doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")) == kept


def test_empty_corpus_runs_through_all_stages(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
