"""Score documents by line quality using a conditional random field (CRF).

Each line containing a word is represented by surface features: character classes, word lengths and
repetition. No vocabulary is used, so the model works for any language with word separators. The
CRF (see `chain_model`) labels each line in the context of its neighbours, and a document's score
is the length-weighted mean of its lines' marginals.

Labels are only available per document, so each line inherits its document's label. Trained on
those alone, the CRF would learn that the label never changes. It is therefore also trained on
chains that span from the middle of one document to the middle of the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, isnotnull, length, when

from tickledger.llm import arrays
from tickledger.llm.chain_model import ChainModel, Chains, fit_chain_model
from tickledger.llm.frames import text_bytes, sample_training_rows
from tickledger.llm.words import WordIndex, window_hashes
from tickledger.operators.top_rows import last_per_key

# Each class's fraction of a line's bytes is a feature. The last class is all non-ASCII bytes.
_BYTE_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    b".,",
    b"!?",
    punctuation.encode().translate(None, b".,!?"),
    bytes(range(128, 256)),
)
_FEATURE_COUNT = len(_BYTE_CLASSES) + 9
# Hinge terms at these quantiles let each feature have a piecewise-linear effect.
_KNOT_QUANTILES = (0.1, 0.5, 0.9)
_TRAINING_CHAIN_LINES = 64
_RESULT_TYPE = "score double, line_scores array<double>"


@dataclass(frozen=True)
class QualityModel:
    """A CRF with the scaling parameters and knots used to transform its input features."""

    mean: np.ndarray
    spread: np.ndarray
    knots: np.ndarray
    field: ChainModel | None = None

    def chains(self, features: np.ndarray, lengths: np.ndarray) -> Chains:
        """Build CRF input chains from an intercept, standardised features and hinge terms."""
        scaled = (features - self.mean) / self.spread
        hinge_terms = [
            np.maximum(features - knot, 0) / self.spread for knot in self.knots
        ]
        return Chains(
            np.hstack([np.ones((len(features), 1)), scaled, *hinge_terms]), lengths
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 100_000,
    ridge: float = 3.0,
) -> QualityModel:
    """Train on the `text` of documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    The sample is limited to `max_documents` complete documents and `max_lines` lines in total.
    Other label values are ignored, duplicate labels count once, and conflicting labels are both
    used. Documents are deduplicated by id. With no training data, the model scores every line 0.5.
    """
    valid_labels_df = labels.where(col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    matched_labels_df = valid_labels_df.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    texts_df = documents.select("doc_id", text_bytes().alias("text"))
    sample_df = texts_df.join(
        broadcast(sample_training_rows(matched_labels_df, max_documents)), "doc_id"
    )
    features_df = sample_df.select(
        "place",
        "quality",
        arrow_udf(_extract_packed_features, "binary")("text").alias("features"),
    )
    line_count = length("features") / (_FEATURE_COUNT * np.dtype(np.float32).itemsize)
    eligible_lines = when(line_count <= max_lines, line_count)
    cumulative_lines = F.sum(eligible_lines).over(Window.orderBy("place"))
    deduped_df = last_per_key(features_df, ["place"], ["features"])
    flagged_df = deduped_df.withColumn(
        "within", isnotnull(eligible_lines) & (cumulative_lines <= max_lines)
    )
    train_table = flagged_df.where("within").toArrow()
    train_table = train_table.sort_by(
        [("place", "ascending"), ("features", "ascending")]
    )

    features = arrays.unpack_runs(train_table["features"], np.float32).reshape(
        -1, _FEATURE_COUNT
    )
    line_counts = (
        arrays.packed_lengths(train_table["features"], np.float32) // _FEATURE_COUNT
    )
    line_labels = np.repeat(
        train_table["quality"].to_numpy().astype(float), line_counts
    )
    return _fit_from_features(features.astype(float), line_counts, line_labels, ridge)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a document `score` from 0 to 1, and `line_scores` for the lines that contain a word.

    Only `text` is read, and it is never truncated. Text that is null or has no words scores 0. All
    input rows and columns are preserved, except that output columns overwrite those with the same
    name. Duplicate rows get identical results. Empty input returns no rows.
    """

    @arrow_udf(_RESULT_TYPE)
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = arrays.batch_texts(texts, max_bytes=2**19)
        return pa.concat_arrays(
            [_score_lines(_LineFeatures(batch), model) for batch in batches]
        )

    scores = score_texts(text_bytes())
    return documents.withColumns(
        {name: scores[name] for name in ("score", "line_scores")}
    )


class _LineFeatures:
    """Line data for a batch of texts: line `counts` per text, `sizes` in bytes and `features`."""

    def __init__(self, texts: Sequence[bytes]):
        words = WordIndex(texts)
        words_after_newlines = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        line_bounds = words_after_newlines[arrays.is_run_start(words_after_newlines)]
        starts = words.starts[line_bounds[:-1]]
        ends = words.ends[line_bounds[1:] - 1]
        self.counts = np.diff(np.searchsorted(line_bounds, words.bounds))
        self.sizes = ends - starts
        word_counts = np.diff(line_bounds)
        word_sizes = words.ends - words.starts
        line_ids = arrays.lengths_to_run_ids(word_counts)
        hashes = words.hashes()
        first_line_ids = np.repeat(
            arrays.lengths_to_offsets(self.counts)[:-1], words.counts
        )

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, line_bounds[:-1], dtype=np.int64) / word_counts

        def byte_fraction(byte_class: bytes) -> np.ndarray:
            mask = words.data.tobytes().translate(
                bytes(byte in byte_class for byte in range(256))
            )
            return (
                np.add.reduceat(np.frombuffer(mask, bool), starts, dtype=np.int32)
                / self.sizes
            )

        def repeat_fraction(
            values: np.ndarray, idx: np.ndarray, scope: np.ndarray
        ) -> np.ndarray:
            return (
                _count_repeats_per_line(
                    values[idx], scope[idx], line_ids[idx], len(starts)
                )
                / word_counts
            )

        columns = [
            *map(byte_fraction, _BYTE_CLASSES),
            np.log(word_counts),
            np.log(self.sizes / word_counts),
            np.isin(words.data[ends - 1], list(b".!?")),
            word_fraction(word_sizes == 1),
            word_fraction(word_sizes <= 3),
            word_fraction(word_sizes > 12),
            word_fraction(
                ~(arrays.is_run_start(hashes) | arrays.is_run_start(line_ids))
            ),
            repeat_fraction(hashes, words.window_starts(1), scope=line_ids),
            repeat_fraction(
                window_hashes(hashes, 4), words.window_starts(4), scope=first_line_ids
            ),
        ]
        self.features = np.column_stack(columns).astype(np.float32)


def _count_repeats_per_line(
    hashes: np.ndarray, scope_starts: np.ndarray, line_ids: np.ndarray, line_count: int
) -> np.ndarray:
    """Count each line's hashes that have already occurred since the line in `scope_starts`."""
    line_bits = 28
    packed_keys = np.sort(hashes >> line_bits << line_bits | line_ids.view(np.uint64))
    key_lines = (packed_keys % 2**line_bits).view(np.int64)
    scope_by_line = np.zeros(line_count, np.int64)
    scope_by_line[line_ids] = scope_starts
    is_repeat = ~arrays.is_run_start(packed_keys >> line_bits)[1:] & (
        key_lines[:-1] >= scope_by_line[key_lines[1:]]
    )
    return np.bincount(key_lines[1:][is_repeat], minlength=line_count)


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            arrays.pack_runs(
                lines.features.ravel(),
                arrays.lengths_to_offsets(lines.counts) * _FEATURE_COUNT,
            )
            for lines in map(_LineFeatures, arrays.batch_texts(texts))
        ]
    )


def _fit_from_features(
    features: np.ndarray, line_counts: np.ndarray, labels: np.ndarray, ridge: float
) -> QualityModel:
    samples = features if len(features) else np.zeros((1, _FEATURE_COUNT))
    scaling = (
        samples.mean(axis=0),
        samples.std(axis=0) + 0.05,
        np.quantile(samples, _KNOT_QUANTILES, axis=0),
    )
    doc_bounds = arrays.lengths_to_offsets(line_counts)
    total_lines = len(features)
    midpoints = total_lines + doc_bounds[:-1] + line_counts // 2
    chunk_starts = np.arange(0, 2 * total_lines, _TRAINING_CHAIN_LINES)
    chain_bounds = np.unique(
        np.concatenate([doc_bounds, midpoints, chunk_starts, [2 * total_lines]])
    )
    chains = QualityModel(*scaling).chains(
        np.vstack([features, features]), np.diff(chain_bounds)
    )
    return QualityModel(*scaling, fit_chain_model(chains, np.tile(labels, 2), ridge))


def _score_lines(lines: _LineFeatures, model: QualityModel) -> pa.Array:
    marginals = model.field.marginals(model.chains(lines.features, lines.counts))
    text_ids = arrays.lengths_to_run_ids(lines.counts)
    text_count = len(lines.counts)
    weighted_sums = np.bincount(text_ids, marginals * lines.sizes, text_count)
    scores = weighted_sums / np.maximum(
        np.bincount(text_ids, lines.sizes, text_count), 1
    )
    line_scores = pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lines.counts), marginals.round(6)
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores.round(9)), line_scores], ["score", "line_scores"]
    )
