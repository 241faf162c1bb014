"""Tests for the corpus queries, run on the sample extract."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_matches_sql, collect_records
from tests.llm.corpus import collect_tuples
from tickledger.llm import queries, sql
from tickledger.llm.tokens import Vocabulary


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.ngram_jaccard_join, sql.NGRAM_JACCARD_JOIN),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
        (queries.exact_top_k, sql.EXACT_TOP_K),
    ],
    ids=["jaccard", "substrings", "top_k"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_piece_checksums_match_token_ids(spark, sample_dir):
    tokenizer = Tokenizer.from_str(Vocabulary.load(queries.TOKENIZER_FILE).definition)
    token_ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    pieces = collect_records(queries.best_fit_packing(spark, sample_dir))
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction"),
    [
        (queries.language_id, "documents", "lang", "lang_pred"),
        (queries.quality_classifier, "labels", "quality", "predicted"),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, table, label, prediction
):
    columns = ("doc_id", "held_out", prediction, "score")
    baseline = sorted(collect_tuples(query(spark, sample_dir), *columns))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, predicted, _ in baseline
        if is_held_out
    }
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    }
    rows = tables[table].to_pylist()
    matches = [
        row.pop(label) == held_out[row["doc_id"]]
        for row in rows
        if row["doc_id"] in held_out
    ]
    assert len(matches) > 20 and sum(matches) >= 0.9 * len(matches)

    tables[table] = pa.Table.from_pylist(rows, tables[table].schema)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    assert sorted(collect_tuples(query(spark, str(tmp_path)), *columns)) == baseline
