"""Detect licence notices using the Dice coefficient of word bigrams.

A notice is usually a small part of its document, so the full text and each paragraph, line and
sentence are scored separately. A passage with a bigrams can only reach a coefficient of t against
templates with between a * t / (2 - t) and a * (2 - t) / t bigrams; other templates are pruned.
A notice can also span any run of consecutive lines and sentences, so a single pass over the text
extends each candidate run for as long as a template can still match it. The scan is one native
Spark expression per row, with no shuffle or Python UDF.
"""

import json
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode_outer,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from tickledger.llm.frames import carried, restore_carried_columns
from tickledger.llm.license_texts import TEMPLATES, LicenseTemplate

# Patterns that split a text into paragraphs, lines and sentences, respectively.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", "\n", r"[.!?]\s|\n")
# Zero-width version of the sentence delimiter, so splitting preserves every character.
_SENTENCE_BOUNDARY = r"(?<=[.!?]\s|\n)"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>>>"
# A run's distinct bigrams are `known` if they appear in any template, and `foreign` otherwise.
_RUNS_TYPE = "array<struct<first: int, known: array<string>, foreign: array<string>>>"
_MATCHES_TYPE = (
    "array<struct<negated_dice: double, license: string, first: int, last: int>>"
)
# Prevents floating-point error from excluding a coefficient equal to the threshold.
_TOLERANCE = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the `licenses` found in `text`, and the best match's `license`, `dice` and `passage`.

    Matching ignores case and punctuation, and treats "licence" as "license". Each passage matches
    the template with the highest coefficient, if it is at least `threshold`; ties are broken by
    licence sort order. Part of one notice can resemble another, so when runs overlap only the
    better match is kept. Both are kept if the better match is a different licence nested inside
    the longer run. `licenses` is sorted and deduplicated.

    Null, empty or unmatched text gets an empty `licenses` array and nulls in the other three
    columns. All input rows and columns are preserved, except that output columns overwrite those
    with the same name. Duplicate rows get identical results. Text is never truncated, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1].")
    least = threshold - _TOLERANCE
    template_records = _template_bigrams(documents.sparkSession, templates)
    templates_col = from_json(lit(json.dumps(template_records)), _TEMPLATES_TYPE)
    signatures = sorted(_select_signature_bigrams(template_records, least))
    vocabulary = sorted(
        {bigram for template in template_records for bigram in template["bigrams"]}
    )

    def has_signature(text: Column) -> Column:
        return exists(_extract_bigrams(text), lambda bigram: bigram.isin(signatures))

    def match_passage(passage: Column) -> Column:
        bigrams = passage.bigrams
        return _find_best_match(
            bigrams, F.size(bigrams), templates_col, least, passage=passage.text
        )

    text = col("text").cast("string")
    passages = array_distinct(
        concat(array(text), *(split(text, sep) for sep in _PASSAGE_DELIMITERS))
    )
    candidates = transform(
        F.filter(passages, has_signature),
        lambda passage: struct(
            passage.alias("text"), _bigram_set(passage).alias("bigrams")
        ),
    )
    passage_matches = array_compact(transform(candidates, match_passage))
    run_matches = _find_multi_sentence_matches(text, templates_col, vocabulary, least)
    matches = when(has_signature(text), concat(passage_matches, run_matches))
    # Use a generator so the optimizer does not repeat the scan for each derived column.
    matches_df = documents.select(
        carried(), explode_outer(array(matches)).alias("found")
    )

    best_match = array_min("found")
    licenses = array_sort(array_distinct("found.license"))
    output_cols = {
        "licenses": coalesce(licenses, array().cast("array<string>")),
        "license": best_match["license"],
        "dice": -best_match["negated_dice"],
        "passage": best_match["passage"],
    }
    return restore_carried_columns(matches_df, output_cols)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), body)[0]


def _normalise_text(text: Column) -> Column:
    standardised = replace(lower(text), lit("licence"), lit("license"))
    return trim(regexp_replace(standardised, _NON_WORD_PATTERN, " "))


def _extract_word_pairs(words: Column) -> Column:
    return regexp_extract_all(words, lit(r"\G(?=(\S++ \S++))\S++ "), 1)


def _extract_bigrams(text: Column) -> Column:
    return _extract_word_pairs(_normalise_text(text))


def _bigram_set(text: Column) -> Column:
    return array_distinct(_extract_bigrams(text))


def _template_bigrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Extract template bigrams in Spark, so templates and passages are normalised identically."""
    texts = from_json(lit(json.dumps([text for _, text in templates])), "array<string>")
    (bigram_sets,) = spark.range(1).select(transform(texts, _bigram_set)).first()
    if not bigram_sets or not all(bigram_sets):
        raise ValueError("There must be templates, and each needs at least two words.")
    return [
        {"license": key, "bigrams": bigrams}
        for (key, _), bigrams in zip(templates, bigram_sets)
    ]


def _select_signature_bigrams(template_records: list[dict], least: float) -> set[str]:
    """Select bigrams for prefiltering: every match contains at least one of them.

    A match contains at least t / (2 - t) of a template's bigrams, which bounds how many it can
    miss. Any subset one larger than that bound must intersect the match. The longest bigrams are
    chosen because they tend to be the rarest.
    """
    signatures = set()
    for template in template_records:
        min_overlap = max(ceil(len(template["bigrams"]) * least / (2 - least)), 1)
        signatures.update(sorted(template["bigrams"], key=len)[min_overlap - 1 :])
    return signatures


def _find_multi_sentence_matches(
    text: Column, templates: Column, vocabulary: list[str], least: float
) -> Column:
    """Return the matches that span multiple lines or sentences."""
    segments = split(text, _SENTENCE_BOUNDARY)

    def filter_templates(text_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            overlap = F.size(array_intersect(template.bigrams, text_bigrams))
            return _has_min_overlap(overlap, F.size(template.bigrams), least)

        return F.filter(templates, has_enough_overlap)

    def find_matches(sentences: Column) -> Column:
        candidate_templates = _let(
            array_distinct(flatten(sentences.known)), filter_templates
        )
        return _let(
            candidate_templates,
            lambda candidates: _scan_sentences(sentences, candidates, least),
        )

    def with_passage(match: Column) -> Column:
        run_text = array_join(
            F.slice(segments, match.first + 1, match.last - match.first + 1), ""
        )
        passage = regexp_replace(run_text, r"\s\z", "")
        return match.dropFields("first", "last").withField("passage", passage)

    matches = _let(_build_sentence_bigrams(segments, vocabulary), find_matches)
    return transform(
        F.filter(matches, lambda match: match.first < match.last), with_passage
    )


def _build_sentence_bigrams(segments: Column, vocabulary: list[str]) -> Column:
    """Return the index (`place`) and bigrams (`own`) of each segment that contains words.

    The `known` and `foreign` fields hold the bigrams the segment adds to a run, including the one
    that spans the boundary with the previous segment.
    """

    def normalise_segment(segment: Column, index: Column) -> Column:
        return struct(index.alias("place"), _normalise_text(segment).alias("words"))

    def build_bigram_struct(segment: Column, previous: Column) -> Column:
        bigrams = _extract_word_pairs(
            concat_ws(" ", substring_index(previous.words, " ", -1), segment.words)
        )
        return _let(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)),
            lambda known: struct(
                segment.place.alias("place"),
                _extract_word_pairs(segment.words).alias("own"),
                known.alias("known"),
                array_except(bigrams, known).alias("foreign"),
            ),
        )

    return _let(
        F.filter(
            transform(segments, normalise_segment), lambda segment: segment.words != ""
        ),
        lambda non_empty: transform(
            non_empty, lambda x, i: build_bigram_struct(x, get(non_empty, i - 1))
        ),
    )


def _scan_sentences(sentences: Column, templates: Column, least: float) -> Column:
    """Find matching runs in a single pass, tracking the runs that end at the current sentence."""
    max_template_size = array_max(
        transform(templates, lambda template: F.size(template.bigrams))
    )
    # A run with more out-of-vocabulary bigrams cannot match, even if it contains a full template.
    max_foreign = max_template_size * (2 - 2 * least) / least

    def match_run(run: Column, last: Column) -> Column:
        size = F.size(run.known) + F.size(run.foreign)
        match = _find_best_match(
            run.known, size, templates, least, first=run.first, last=last
        )
        return when(_has_min_overlap(F.size(run.known), size, least), match)

    def update_state(state: Column, sentence: Column) -> Column:
        def with_matches(runs: Column) -> Column:
            new_matches = array_compact(
                transform(runs, lambda run: match_run(run, sentence.place))
            )
            return struct(
                runs.alias("runs"),
                _merge_best_match(state.kept, new_matches).alias("kept"),
            )

        return _let(_extend_runs(state.runs, sentence, max_foreign), with_matches)

    runs = array().cast(_RUNS_TYPE)
    matches = array().cast(_MATCHES_TYPE)
    return aggregate(
        sentences, struct(runs.alias("runs"), matches.alias("kept")), update_state
    ).kept


def _extend_runs(runs: Column, sentence: Column, max_foreign: Column) -> Column:
    """Extend each run with the sentence, prune those that cannot match, and start a new run.

    Each run contains the next, so runs of equal size have identical bigrams and only the shorter
    is kept. This bounds the number of runs regardless of how often lines repeat.
    """

    def build_run(first: Column, known: Column, foreign: Column) -> Column:
        return struct(
            first.alias("first"), known.alias("known"), foreign.alias("foreign")
        )

    def extend_run(run: Column) -> Column:
        known = array_union(run.known, sentence.known)
        return build_run(run.first, known, array_union(run.foreign, sentence.foreign))

    def can_match(run: Column) -> Column:
        return (F.size(run.known) > 0) & (F.size(run.foreign) <= max_foreign)

    def count_bigrams(run: Column) -> Column:
        return array_size(run.known) + array_size(run.foreign)

    def deduplicate(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda run, i: ~count_bigrams(run).eqNullSafe(
                count_bigrams(get(candidates, i + 1))
            ),
        )

    bigrams, known = sentence.own, sentence.known
    new_run = build_run(
        sentence.place, array_intersect(bigrams, known), array_except(bigrams, known)
    )
    return _let(
        array_append(F.filter(transform(runs, extend_run), can_match), new_run),
        deduplicate,
    )


def _merge_best_match(matches: Column, new_matches: Column) -> Column:
    """Merge into `matches` the best new match not suppressed by a better overlapping one."""

    def is_eligible(new: Column) -> Column:
        def suppresses_new(old: Column) -> Column:
            is_nested = (new.first < old.first) & (new.license != old.license)
            return (
                (old.last >= new.first)
                & (old.negated_dice < new.negated_dice)
                & ~is_nested
            )

        return ~exists(matches, suppresses_new)

    def is_duplicate(match: Column) -> Column:
        def takes_precedence(other: Column) -> Column:
            is_equal_or_better = other.negated_dice <= match.negated_dice
            return (
                (other.license == match.license)
                & (other.last < match.last)
                & is_equal_or_better
            )

        return exists(matches, takes_precedence)

    def add_match(new: Column) -> Column:
        def should_keep(old: Column) -> Column:
            is_replaced = (old.last >= new.first) & (
                new.negated_dice <= old.negated_dice
            )
            return ~is_replaced & ~is_duplicate(old)

        return when(new.isNull(), matches).otherwise(
            array_append(F.filter(matches, should_keep), new)
        )

    return _let(array_min(F.filter(new_matches, is_eligible)), add_match)


def _has_min_overlap(overlap: Column, size: Column, least: float) -> Column:
    """Check whether sharing `overlap` of `size` bigrams can give a Dice coefficient of `least`."""
    return overlap * (2 - least) >= size * least


def _find_best_match(
    bigrams: Column,
    size: Column,
    templates: Column,
    least: float,
    **extra_fields: Column
) -> Column:
    """Return a passage's best template match as a struct that sorts best first, or null if none.

    `size` is the passage's total bigram count; `bigrams` may omit out-of-vocabulary bigrams.
    """

    def within_size_bounds(template: Column) -> Column:
        template_size = F.size(template.bigrams)
        return 2 * F.least(size, template_size) >= least * (size + template_size)

    def score_template(template: Column) -> Column:
        overlap = F.size(array_intersect(bigrams, template.bigrams))
        return struct(
            (-2 * overlap / (size + F.size(template.bigrams))).alias("negated_dice"),
            template.license.alias("license"),
            *(value.alias(name) for name, value in extra_fields.items()),
        )

    scored_templates = transform(
        F.filter(templates, within_size_bounds), score_template
    )
    return array_min(
        F.filter(scored_templates, lambda match: match.negated_dice <= -least)
    )
