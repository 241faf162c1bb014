"""Rule-based URL filtering, with a classifier trained on the rule labels for unmatched URLs.

Two character n-gram language models are trained, one on the URLs that rules allow and one on those
they block. Each interpolates contexts of 0 to `order` characters with Witten-Bell smoothing, so a
long context is weighted by how often it was observed. A URL's score is the log-likelihood ratio
per character. Platt scaling, fitted on held-out labelled URLs, converts the score to a block
probability.

Only built-in Spark expressions are used. The models are DataFrames, so they have no size limit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from tickledger.llm.frames import (
    Materializer,
    carried,
    restore_carried_columns,
    scratch_tables,
    stored,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER = 1 / 256
# One in this many labelled URLs is held out from training for calibration.
_CALIBRATION_FOLDS = 5
# Log-likelihoods are summed as integer multiples of this unit, so sums are order-independent.
_LOG_UNIT = 1e-6
# Scores are calibrated on a histogram of at most 4,001 bins per verdict.
_BIN_WIDTH, _SCORE_LIMIT = 0.005, 10.0
_PRIOR_STRENGTH = 1e-3


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 5,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `block_probability` and `verdict`.

    The longest matching rule applies, with ties going to the first listed. If none matches, `rule`
    is null and the URL is blocked when its probability exceeds `block_threshold`. If the rules
    match no URLs at all, every probability is 0.5.

    A URL that is null or has no `://` gets an empty host and path, and null is scored as an empty
    URL. Duplicate URLs are counted once. All rows and columns are preserved; columns named like an
    output column are overwritten. URLs are never truncated, and empty input returns no rows.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    with_rules = pages.select(
        carried(),
        url.alias("url"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    ).withColumn("rule", _match_longest_rule(rules))

    with scratch_tables(pages.sparkSession) as store:
        urls = (
            with_rules.select("url", "rule.verdict")
            .distinct()
            .withColumns(
                {
                    "url_no": monotonically_increasing_id(),
                    "calibrates": pmod(xxhash64("url"), _CALIBRATION_FOLDS) == 0,
                }
            )
        )
        scores = stored(_score_urls(store(urls), order, store))
    slope, intercept = _fit_platt_scaling(_collect_calibration_bins(scores))

    probability = 1 / (1 + exp(-(slope * col("score") + intercept)))
    predicted_verdict = when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    results = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", predicted_verdict),
        "block_probability": probability,
    }
    return restore_carried_columns(
        _sort_merge_join(with_rules, scores.select("url", "score"), "url"), results
    )


def _sort_merge_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Force a sort-merge join, as both sides scale with the URLs and must not be broadcast.

    Spark would pick a broadcast side from its compressed file size, ignoring the rows that
    `explode` adds. A sort-merge join spills instead, and its skewed keys can be split.
    """
    return left.join(right.hint("merge"), key)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _score_urls(urls: DataFrame, order: int, store: Materializer) -> DataFrame:
    """Add each URL's mean log-likelihood ratio as `score`."""
    padded = concat(lit(_START * order), _lower_ascii(col("url")), lit(_END))
    ngram_array = regexp_extract_all(padded, lit(rf"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngrams = urls.withColumn("gram", explode(ngram_array))
    training_counts = (
        count_if((col("verdict") == verdict) & ~col("calibrates")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    log_ratios = store(
        _compute_log_ratios(store(ngrams.groupBy("gram").agg(*training_counts)), order)
    )
    mean_log_ratio = F.sum("log_ratio") * _LOG_UNIT / F.count("*")
    scores = (
        _sort_merge_join(ngrams, log_ratios, "gram")
        .groupBy("url_no")
        .agg(mean_log_ratio.alias("score"))
    )
    return _sort_merge_join(urls, scores, "url_no")


def _compute_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's blocked-to-allowed log ratio of P(last character | context)."""
    suffixes = counts.withColumn("size", explode(sequence(lit(1), lit(order + 1))))
    suffixes = suffixes.withColumn("tail", F.right("gram", "size"))
    suffix_counts = suffixes.groupBy("tail").agg(
        F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK)
    )
    # A context has one row per distinct next character, so window partitions stay small.
    context_window = Window.partitionBy(F.left("tail", length("tail") - 1))

    def compute_smoothing_terms(verdict: str) -> Column:
        n_distinct = count_if(col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + n_distinct
        discounted_prob = coalesce(try_divide(verdict, denominator), lit(0.0))
        escape_prob = coalesce(try_divide(n_distinct, denominator), lit(1.0))
        return struct(discounted_prob.alias("own"), escape_prob.alias("escape")).alias(
            verdict
        )

    smoothing_terms = suffix_counts.select(
        "tail", compute_smoothing_terms(ALLOW), compute_smoothing_terms(BLOCK)
    )
    terms_by_size = sort_array(collect_list(struct("size", ALLOW, BLOCK)))

    def compute_likelihood(verdict: str) -> Column:
        return aggregate(
            terms_by_size[verdict],
            lit(_UNSEEN_CHARACTER),
            lambda lower_order_prob, term: term.own + term.escape * lower_order_prob,
        )

    log_ratio = F.round(
        log(compute_likelihood(BLOCK) / compute_likelihood(ALLOW)) / _LOG_UNIT
    ).cast("long")
    by_ngram = _sort_merge_join(
        suffixes.select("gram", "size", "tail"), smoothing_terms, "tail"
    ).groupBy("gram")
    return by_ngram.agg(log_ratio.alias("log_ratio"))


def _collect_calibration_bins(scores: DataFrame) -> list[tuple[float, bool, int]]:
    clipped_score = greatest(least("score", lit(_SCORE_LIMIT)), lit(-_SCORE_LIMIT))
    holdout = scores.where(col("calibrates") & isnotnull("verdict"))
    bins = holdout.groupBy(
        F.round(clipped_score / _BIN_WIDTH) * _BIN_WIDTH, col("verdict") == BLOCK
    )
    return sorted(map(tuple, bins.count().collect()))


def _fit_platt_scaling(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit a logistic regression to (score, is_blocked, count) bins; return (slope, intercept).

    If either class is missing there is nothing to fit, so the identity transform is returned.
    """
    n_blocked = sum(count for _, is_blocked, count in bins if is_blocked)
    n_allowed = sum(count for _, is_blocked, count in bins if not is_blocked)
    if not n_blocked or not n_allowed:
        return 1.0, 0.0
    # Soft targets keep the slope finite when the classes are perfectly separable.
    target = {True: (n_blocked + 1) / (n_blocked + 2), False: 1 / (n_allowed + 2)}
    slope, intercept = 0.0, 0.0
    for _ in range(50):
        grad_slope = _PRIOR_STRENGTH * slope
        grad_intercept = 0.0
        hess_slope = _PRIOR_STRENGTH
        hess_cross = 0.0
        hess_intercept = _PRIOR_STRENGTH
        for score, is_blocked, count in bins:
            predicted = (1 + math.tanh((slope * score + intercept) / 2)) / 2
            error = count * (predicted - target[is_blocked])
            variance = count * predicted * (1 - predicted)
            grad_slope += error * score
            grad_intercept += error
            hess_slope += variance * score**2
            hess_cross += variance * score
            hess_intercept += variance
        determinant = hess_slope * hess_intercept - hess_cross**2
        slope -= (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept -= (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
    return slope, intercept
