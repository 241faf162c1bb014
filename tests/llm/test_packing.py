"""Tests for tokenization and packing: lossless round trip and equivalence to naive best fit."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_records
from tests.llm.corpus import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    table,
    text,
    with_clashes,
)
from tickledger.llm.packing import assemble_sequences, pack_best_fit, plan_best_fit
from tickledger.llm.tokens import ID_TYPE, Vocabulary, tokenize_into_pieces

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a<|endoftext|>b",
    "it's  \n\n 12 ½ 漢字 🙂\x1c\x85\u180e x",
    " " * 30_000 + "a",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


def brute_force_bin_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_brute_force_best_fit(lengths):
    fills = defaultdict(int)
    for slots in plan_best_fit(Counter(lengths), 24):
        for piece_index in range(slots.pieces):
            sequence_index, slot_index = divmod(piece_index, slots.per_sequence)
            assert (
                fills[slots.first_sequence + sequence_index]
                == slots.first_offset + slot_index * slots.length
            )
            fills[slots.first_sequence + sequence_index] += slots.length
    assert sorted(fills.values()) == brute_force_bin_fills(lengths, 24)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    plan = plan_best_fit(histogram, 1024)
    assert len(plan) < 5000 and sum(slots.pieces for slots in plan) == sum(
        histogram.values()
    )


@pytest.mark.parametrize(
    ("name", "fast"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, fast):
    vocab = Vocabulary.load(name)
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x3000)), *" \n'sdt1a" * 1000]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=200)) for _ in range(300)),
    ]
    encode = vocab.encoder()
    tokenizer = Tokenizer.from_str(vocab.definition)
    assert bool(vocab.ranks) == fast
    for content in texts:
        assert (
            encode(content).tolist()
            == tokenizer.encode(content, add_special_tokens=False).ids
        )


def test_sequences_contain_every_document_exactly_once(spread, vocabulary):
    texts = [None, *EDGE_CASE_TEXTS, "a" + " a" * 62, "a" + " a" * 63, text(0, 20_000)]
    rows = [*enumerate(texts + [text(i, i % 40) for i in range(200)]), (None, "no id")]
    rows.append(rows[50])
    docs_df = with_clashes(table(spread, TEXT_SCHEMA, rows), "length")
    pieces_df = with_clashes(tokenize_into_pieces(docs_df, vocabulary, 2, 64), "offset")
    packed_df = pack_best_fit(pieces_df, 64)
    packed_rows = collect_records(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }

    expected = []
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, content in rows:
        ids = [*tokenizer.encode(content or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -64)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, piece, start, tuple(ids[start:end])))

    def unpack_piece(row):
        ids = np.frombuffer(sequences[row["sequence_id"]], ID_TYPE)[row["offset"] :]
        return (
            row["doc_id"],
            row["piece"],
            row["start"],
            tuple(ids[: row["length"]].tolist()),
        )

    assert Counter(map(unpack_piece, packed_rows)) == Counter(expected)
    fills = sorted(len(ids) // ID_TYPE.itemsize for ids in sequences.values())
    assert fills == brute_force_bin_fills([row["length"] for row in packed_rows], 64)
    assert preserves_conflicting_columns(packed_rows)


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = table(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, 9), (2, 0, None), (3, 0, 8)],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_best_fit(pieces_df, 8)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        pack_best_fit(
            tokenize_into_pieces(table(spark, TEXT_SCHEMA), vocabulary, 2, 64), 64
        ).count()
        == 0
    )
