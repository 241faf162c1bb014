"""Language identification with a string kernel.

The method follows Ionescu, Popescu and Cahill, "String Kernels for Native Language Identification"
(2016). The blended-spectrum presence kernel counts the character n-grams of length 1 to 4 that two
texts share, normalised so that self-similarity is 1. Each language has a one-vs-rest kernel ridge
regression.

The Nystroem approximation expresses each regression in terms of a few landmark texts, so training
reduces to summing small matrices across partitions. N-grams are identified by 64-bit hashes and
looked up in the landmark vocabulary, so the counts remain accurate for texts of any length.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit

from tickledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    is_run_start,
    batch_texts,
)
from tickledger.llm.frames import scratch_tables, text_bytes, sample_training_rows

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# Sum shared n-grams in batches of this size so that each partial count fits in 16 bits.
_NGRAM_BATCH_SIZE = 2**15
_BATCH_LIMITS = {"max_bytes": 2**19, "max_rows": 128}
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class Landmarks:
    """An inverted index of the n-grams in the landmark texts.

    `vocabulary` holds the sorted n-gram hashes, `holders` a packed bitmap per n-gram marking the
    landmarks that contain it, and `sizes` the number of n-grams in each landmark.
    """

    vocabulary: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier whose `weights` have one row per landmark and one column per language."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 192,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using up to `texts_per_language` distinct texts of each.

    Texts are never truncated. Rows with a null language or no letters are ignored, as are all other
    columns. If no rows remain, the returned model has no languages.
    """
    valid_rows = labelled.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    examples = valid_rows.select(col("lang").cast("string"), text_bytes().alias("text"))
    with scratch_tables(labelled.sparkSession) as store:
        sample = store(sample_training_rows(examples, texts_per_language, ["lang"]))
        languages = tuple(
            sorted(row.lang for row in sample.select("lang").distinct().collect())
        )
        if not languages:
            return LanguageModel((), _build_landmarks([]), np.zeros((0, 0)))
        # Order by sample rank to select landmarks round-robin across languages.
        landmark_rows = sample.orderBy("place", "lang").limit(
            max(landmarks, len(languages))
        )
        texts = pa.array(
            sorted(row.text for row in landmark_rows.collect()), pa.large_binary()
        )
        ngram_sets = [
            ngrams
            for chunk in batch_texts(texts, **_BATCH_LIMITS)
            for ngrams in _extract_ngrams(chunk)[0]
        ]
        landmark_index = _build_landmarks(ngram_sets)
        sums = _build_normal_equations(sample, landmark_index, languages)

    gram_matrix, moments = np.hsplit(sums, [len(ngram_sets)])
    landmark_kernel = _compute_kernel(ngram_sets, landmark_index)
    weights = np.linalg.lstsq(
        gram_matrix + ridge * landmark_kernel, moments, rcond=1e-12
    )[0]
    return LanguageModel(languages, landmark_index, weights)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, the highest regression output clipped to [0, 1].

    Predictions use only `text`, without truncation. Null texts and texts without letters get `und`
    with score 0, as do all texts if the model has no languages. Ties resolve to the language that
    sorts first. All rows and columns are preserved, except that existing `lang_pred` and `score`
    columns are replaced. Duplicate rows get identical results. Empty input produces empty output.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                _predict_languages(chunk, model)
                for chunk in batch_texts(texts, **_BATCH_LIMITS)
            ]
            yield pa.concat_arrays(results)

    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    prediction = predict(text_bytes())
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def meets_language_threshold(model: LanguageModel, min_score: float) -> Column:
    """Check whether the overall score or mean passage score of `text` is at least `min_score`.

    A text with far more distinct n-grams than the landmarks scores low even in a known language.
    Scoring by passage corrects for this, while text in an unknown script scores low either way.
    """

    @arrow_udf("boolean")
    def meets_threshold(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                score >= min_score or _mean_passage_score(text, model) >= min_score
                for chunk in batch_texts(texts, **_BATCH_LIMITS)
                for text, score in zip(chunk, _score_texts(chunk, model))
            ]
            yield pa.array(results, pa.bool_())

    return meets_threshold(text_bytes()) if model.languages else lit(False)


def _mean_passage_score(text: bytes, model: LanguageModel) -> float:
    """Average the scores of equal-length passages with about as many n-grams as a landmark."""
    content = text.decode(errors="replace")
    num_passages = max(len(content) // int(np.median(model.landmarks.sizes)), 1)
    offsets = [len(content) * i // num_passages for i in range(num_passages + 1)]
    passages = pa.array(
        [content[start:end].encode() for start, end in zip(offsets, offsets[1:])]
    )
    scores = [
        _score_texts(chunk, model) for chunk in batch_texts(passages, **_BATCH_LIMITS)
    ]
    return np.concatenate(scores).mean()


def _score_texts(texts: Sequence[bytes], model: LanguageModel) -> np.ndarray:
    return _predict_languages(texts, model).field("score").to_numpy()


def _predict_languages(texts: Sequence[bytes], model: LanguageModel) -> pa.Array:
    ngram_sets, has_letter = _extract_ngrams(texts)
    raw_scores = (_compute_kernel(ngram_sets, model.landmarks) @ model.weights).round(6)
    labels = np.where(
        has_letter, np.array(model.languages)[raw_scores.argmax(axis=1)], UNDETERMINED
    )
    scores = np.where(has_letter, raw_scores.max(axis=1).clip(0, 1), 0.0)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _build_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: tuple
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the sample-landmark kernel and Y holds one-hot labels."""
    shape = (len(landmarks.sizes), len(landmarks.sizes) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            chunks = batch_texts(batch["text"], **_BATCH_LIMITS)
            kernel = np.vstack(
                [
                    _compute_kernel(_extract_ngrams(chunk)[0], landmarks)
                    for chunk in chunks
                ]
            )
            labels = np.array(batch["lang"].to_pylist())[:, None] == np.array(languages)
            sums += kernel.T @ np.hstack([kernel, labels])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partials = (
        sample.repartition(_TRAINING_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partials)


def _build_landmarks(ngram_sets: Sequence[np.ndarray]) -> Landmarks:
    vocabulary = _unique_hashes(np.concatenate([np.zeros(0, np.uint64), *ngram_sets]))
    bitmaps = np.zeros((len(vocabulary), (len(ngram_sets) + 7) // 8), np.uint8)
    for i, ngrams in enumerate(ngram_sets):
        bitmaps[vocabulary.searchsorted(ngrams), i // 8] |= 0x80 >> i % 8
    return Landmarks(
        vocabulary, bitmaps, np.array([len(ngrams) for ngrams in ngram_sets])
    )


def _compute_kernel(
    ngram_sets: Sequence[np.ndarray], landmarks: Landmarks
) -> np.ndarray:
    """Compute the normalised kernel between each text's n-gram set and each landmark."""
    overlaps = np.zeros((len(ngram_sets), len(landmarks.sizes)))
    for counts, ngrams in zip(overlaps, ngram_sets):
        indices = landmarks.vocabulary.searchsorted(ngrams)
        shared = indices[landmarks.vocabulary.take(indices, mode="clip") == ngrams]
        for start in range(0, len(shared), _NGRAM_BATCH_SIZE):
            bitmaps = landmarks.holders.take(
                shared[start : start + _NGRAM_BATCH_SIZE], axis=0
            )
            bits = np.unpackbits(bitmaps).reshape(len(bitmaps), -1)
            counts += bits.sum(axis=0, dtype=np.uint16)[: len(counts)]
    return overlaps / np.sqrt(
        np.outer([len(ngrams) for ngrams in ngram_sets], landmarks.sizes)
    )


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return ordered[is_run_start(ordered)]


def _extract_ngrams(texts: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's distinct n-gram hashes and whether the text contains a letter.

    Letters are lower-cased, combining marks are kept and all other characters become spaces. Texts
    are padded with spaces so that n-grams never span adjacent texts in the batch.
    """
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded = [padding + text.decode(errors="replace") for text in texts]
    lengths = [len(text) for text in padded]
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(alphabet[-1] + 1, ord(" "), np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code in alphabet.tolist():
        if unicodedata.category(chr(code))[0] in "LM":
            char_map[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                chr(code).isalpha(),
            )

    characters = char_map[code_points]
    offsets = lengths_to_offsets(lengths)
    hashes, by_length = np.zeros(offsets[-1], np.uint64), []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes += characters[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
        by_length.append(
            [_unique_hashes(ngrams) for ngrams in np.split(hashes, offsets[1:-1])]
        )
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    return [np.concatenate(ngrams) for ngrams in zip(*by_length)], has_letter
