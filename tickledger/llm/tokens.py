"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tickledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    pack_runs,
    positions_in_runs,
    batch_texts,
)
from tickledger.llm.frames import text_bytes

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern for byte-level BPE. The atomic group does not affect the matches; it
# lets all non-whitespace alternatives be tried in one step.
_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Byte-level BPE maps these bytes to themselves, and all others to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` JSON file, serialised and sent to the executors.

    For a plain byte-level BPE, `ranks` holds the same vocabulary for `tiktoken`, which produces the
    same ids about six times as fast.
    """

    definition: str
    ranks: dict[bytes, int] | None
    added_tokens: tuple[str, ...]

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer from `directory`, which defaults to $TOKENIZER_DIR."""
        definition = Path(
            directory or os.environ["TOKENIZER_DIR"], file_name
        ).read_text("utf-8")
        config = json.loads(definition)
        added_tokens = tuple(token["content"] for token in config["added_tokens"])
        return cls(
            definition,
            _byte_ranks(config) if _is_plain_byte_bpe(config) else None,
            added_tokens,
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text as token ids without adding special tokens."""
        fallback_tokenizer, fast_encoder = None, None
        if self.ranks:
            fast_encoder = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=self.ranks,
                special_tokens={},
            )

        def encode(text: str) -> np.ndarray:
            nonlocal fallback_tokenizer
            if fast_encoder and _can_use_fast_encoder(text, self.added_tokens):
                return fast_encoder.encode_to_numpy(text, disallowed_special=())
            fallback_tokenizer = fallback_tokenizer or Tokenizer.from_str(
                self.definition
            )
            return np.array(
                fallback_tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )

        return encode


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, eos_id: int, max_length: int
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (0-based), `start`, `length` and binary `ids`.

    Each document is tokenized in full and terminated with `eos_id`. It is split only if longer than
    `max_length`, and only its first piece may be short. Null or empty text yields just `eos_id`,
    and invalid UTF-8 is decoded as U+FFFD. Every row yields pieces, including duplicates and rows
    with a null id. Other columns are ignored. Empty input returns no rows.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, eos = None, np.array([eos_id], ID_TYPE)
        for batch in batches:
            encode, offset = encode or vocabulary.encoder(), 0
            for texts in batch_texts(batch["text"]):
                token_ids = [
                    np.append(encode(text.decode(errors="replace")), eos)
                    for text in texts
                ]
                yield _split_into_pieces(
                    batch["doc_id"].slice(offset, len(texts)), token_ids, max_length
                )
                offset += len(texts)

    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: list[np.ndarray], max_length: int
) -> pa.RecordBatch:
    doc_lengths = np.array([len(doc_tokens) for doc_tokens in token_ids])
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = positions_in_runs(piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pack_runs(
                np.concatenate(token_ids, dtype=ID_TYPE),
                lengths_to_offsets(ends - starts),
            ),
        }
    )


def _can_use_fast_encoder(text: str, added_tokens: tuple[str, ...]) -> bool:
    """Reject added tokens (unsupported) and huge whitespace runs (they overflow the matcher)."""
    chunks = (
        text[start : start + 10_000] for start in range(10_000, len(text), 10_000)
    )
    return not any(map(str.isspace, chunks)) and not any(
        token in text for token in added_tokens
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard pattern and merges in id order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    extra_options = [
        config.get(name) for name in ("normalizer", "truncation", "padding")
    ] + [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        any(extra_options)
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"]["".join(pair)] for pair in pairs]
    uses_standard_split = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    return uses_standard_split and merged_ids == sorted(set(merged_ids))


def _byte_ranks(config: dict) -> dict[bytes, int]:
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    code_point_to_byte = dict(enumerate(non_printable, start=256))
    added_ids = {token["id"] for token in config["added_tokens"]}
    return {
        token.translate(code_point_to_byte).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id not in added_ids
    }
