"""Detect toxic passages as maximal scoring segments of a text's per-word log-odds.

Toxic marker words are scored by their log-odds, and all other words score slightly below zero.
One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text the top score
follows an extreme-value distribution (Karlin and Altschul, 1990), which gives the significance of a
passage for a text of that length. A short toxic passage is therefore detected even in a long text,
while an isolated word is not.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    concat,
    greatest,
    left,
    length,
    lit,
    log,
    log1p,
    when,
)

from stridelake.llm.examples import labelled_examples
from stridelake.llm.tasks import map_slices, per_text
from stridelake.llm.texts import (
    WHITESPACE_BYTES,
    UTF8_CONTINUATION_BYTES,
    Runs,
    Texts,
    to_bytes_list,
)
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import staging_area

register_pickle_by_value(__name__)

MAX_TOXICITY = 0.5

_SEPARATORS = WHITESPACE_BYTES + string.punctuation.encode()
_TYPOGRAPHIC_MARKS = "¡¿«»‹›‘’‚“”„…–— "
_PASSAGE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "surprise": pa.float64(),
    }
)
_PASSAGES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, log_odds: double, surprise: double>>"
)

# A marker must exceed this toxic-to-clean frequency ratio; lower ratios mostly reflect language or
# topic. A likelihood-ratio test against that ratio must reach this chi-squared value.
_MIN_RATIO, _MIN_CHI_SQUARED = 3.0, 3.84
# Words too rare to be markers are grouped by a prefix of this length, with "*" appended.
_STEM_LETTERS = 5


def find_maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (first index, last index, sum), in linear time."""
    segments, total = [], 0.0
    for last, score in enumerate(scores):
        first, low, total = last, total, total + score
        if score <= 0:
            continue
        lower_idx = len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx][2] >= low:
                lower_idx = segments[lower_idx][4]
            if lower_idx < 0 or segments[lower_idx][3] >= total:
                break
            first, _, low, _, next_lower_idx = segments[lower_idx]
            del segments[lower_idx:]
            lower_idx = next_lower_idx
        # Store the cumulative sums before and after the segment, and the index of the nearest
        # earlier segment with a lower starting sum.
        segments.append((first, last, low, total, lower_idx))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


@dataclass(frozen=True)
class Calibration:
    """A logistic curve in log(1 + surprise), with a floor and ceiling to allow for label noise."""

    midpoint: float = 2.0
    slope: float = 4.0
    floor: float = 0.0
    ceiling: float = 1.0

    def probability(self, surprise, backend=np):
        """Evaluate on arrays with ``numpy``, or on columns with ``pyspark.sql.functions``."""
        odds_against = backend.exp(
            self.slope * (self.midpoint - backend.log1p(surprise))
        )
        return self.floor + (self.ceiling - self.floor) / (1 + odds_against)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts without a shuffle. Words are split on punctuation and matched ignoring case.

    A clean text of n words is expected to contain ``rate * n * exp(-s)`` passages that score at
    least s. The exponent needs no scale factor, since the scores are natural log-odds.
    """

    markers: dict[str, float]
    other_words: float
    rate: float = 1.0
    calibration: Calibration = Calibration()

    def passages(
        self, text: Column | str = "text", min_surprise: float = 0.0
    ) -> Column:
        """Return each text's significant passages in order; empty for a null or empty text.

        ``start`` and ``end`` are zero-based character offsets, with ``end`` exclusive. ``surprise``
        is the negative log of the expected number of such passages in clean text of equal length.
        """

        def find_passages(texts: Texts) -> pa.Array:
            passages_by_text = [[] for _ in range(len(texts))]
            for text_idx, passage in self._scan(texts):
                if passage[-1] > min_surprise:
                    passages_by_text[text_idx].append(passage)
            return pa.array(passages_by_text, pa.list_(_PASSAGE_ARROW_TYPE))

        return per_text(text, find_passages, _PASSAGES_SCHEMA)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, based on its passages' total surprise."""
        surprise = aggregate(
            self.passages(text), lit(0.0), lambda acc, p: acc + p["surprise"]
        )
        return self.calibration.probability(surprise, F)

    def keep_clean(
        self, documents: DataFrame, max_score: float = MAX_TOXICITY
    ) -> DataFrame:
        """Return rows scoring below ``max_score``, unchanged. Each row is scored independently."""
        return documents.filter(self.score() < max_score)

    def _scan(
        self, texts: Texts
    ) -> Iterator[tuple[int, tuple[int, int, float, float]]]:
        words, vocab = _tokenize_words(texts)
        get_weight = self.markers.get
        vocab_weights = (
            get_weight(word) or get_weight(word[:_STEM_LETTERS] + "*", 0.0)
            for word in vocab
        )
        weights = np.fromiter(vocab_weights, float)[words.codes]
        all_hits = np.flatnonzero(weights)
        hit_bounds = np.searchsorted(all_hits, words.bounds)
        continuations = np.flatnonzero(texts.is_in(UTF8_CONTINUATION_BYTES))
        for text_idx in np.flatnonzero(np.diff(hit_bounds)):
            hits = all_hits[hit_bounds[text_idx] : hit_bounds[text_idx + 1]]
            # Collapse the non-marker words between two markers into a single score.
            scores = np.empty(2 * len(hits) - 1)
            scores[::2], scores[1::2] = (
                weights[hits],
                (np.diff(hits) - 1) * self.other_words,
            )
            baseline = np.log(self.rate * words.per_text[text_idx])
            for first, last, log_odds in find_maximal_segments(scores.tolist()):
                offsets = [
                    texts.offsets[text_idx],
                    words.starts[hits[first // 2]],
                    words.ends[hits[last // 2]],
                ]
                origin, start, end = (
                    offsets - np.searchsorted(continuations, offsets)
                ).tolist()
                yield text_idx, (
                    start - origin,
                    end - origin,
                    log_odds,
                    log_odds - baseline,
                )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    prior_count: float = 5.0,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents; ``labels`` has doc_id and label (1: toxic).

    Word counts are computed in Spark. All significant words and stems become markers, and the rest
    are pooled. The Dirichlet prior adds ``prior_count`` pseudocounts to each, split in proportion
    to class size. Calibration uses leave-one-out scores. Near-duplicates count as one example if
    their labels agree; otherwise each counts towards its own label. If either class has no
    examples, the model flags nothing as toxic.
    """
    with (
        labelled_examples(documents, labels, max_examples) as examples,
        staging_area(documents.sparkSession) as stage,
    ):
        counts = stage(_count_words_by_class(examples))
        totals = counts.agg(
            *[F.sum(name).alias(name) for name in counts.columns[1:]]
        ).first()
        if not (totals.toxic_uses and totals.clean_uses):
            return ToxicityModel({}, 0.0)
        (num_toxic_examples,) = examples.agg(
            F.sum(col("label") * col("weight"))
        ).first()
        significance = _significance(totals, num_toxic_examples)
        counts = stage(
            _add_stem_counts(counts, significance).filter(col("toxic_texts") > 0)
        )

        def fit_from_counts(counts: DataFrame) -> ToxicityModel:
            significant_rows = sorted(counts.filter(significance.isNotNull()).collect())
            return _build_log_odds_model(significant_rows, totals, prior_count)

        if not (model := fit_from_counts(counts)).markers:
            return model

        def score_leave_one_out(label: int, class_name: str) -> DataFrame:
            """Score a class's examples with its word counts reduced by one (leave-one-out)."""
            count_cols = {f"{class_name}_uses", f"{class_name}_texts"}
            decremented = {
                column: greatest(col(column) - 1, lit(0)) for column in count_cols
            }
            loo_model = fit_from_counts(
                counts.filter(col(f"{class_name}_texts") > 0).withColumns(decremented)
            )
            passages = replace(loo_model, other_words=model.other_words).passages(
                min_surprise=-np.inf
            )
            class_examples = examples.filter(col("label") == label)
            return class_examples.select(
                "label", "weight", passages["surprise"].alias("surprises")
            )

        scored_df = stage(
            score_leave_one_out(0, "clean").union(score_leave_one_out(1, "toxic"))
        )
        return _calibrate_model(model, scored_df)


def _tokenize_words(texts: Texts) -> tuple[Runs, list[str]]:
    """Return a batch's words and the normalized lookup key of each distinct word."""
    words = Runs(texts, _SEPARATORS)
    decoded = (
        word.decode("utf-8", "replace") for word in to_bytes_list(words.distinct)
    )
    return words, [word.casefold().strip(_TYPOGRAPHIC_MARKS) for word in decoded]


def _count_words_by_class(examples: DataFrame) -> DataFrame:
    """Compute term and document frequencies per word and class, weighted by example weight."""

    def count_words(texts: Texts, batch: pa.RecordBatch) -> dict:
        words, vocab = _tokenize_words(texts)
        is_toxic = batch["label"].to_numpy() == 1
        weights = batch["weight"].to_numpy()
        counts = {"word": pa.array(vocab, pa.string())}
        units = {"uses": (words.owners, words.codes), "texts": words.once_per_text()}
        for unit, (text_indices, codes) in units.items():
            for class_name, mask in {"toxic": is_toxic, "clean": ~is_toxic}.items():
                weighted_counts = np.bincount(
                    codes, (weights * mask)[text_indices], len(vocab)
                )
                counts[f"{class_name}_{unit}"] = weighted_counts.astype(float)
        return counts

    count_cols = ["toxic_uses", "clean_uses", "toxic_texts", "clean_texts"]
    schema = ", ".join(["word string", *[f"{name} double" for name in count_cols]])
    partial_counts = map_slices(
        examples.select("text", "label", "weight"), count_words, schema
    )
    return partial_counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def _significance(totals: Row, num_toxic_examples: float) -> Column:
    """Return chi-squared for words significantly more common in toxic texts, otherwise null.

    More examples produce more false positives, so the threshold grows with the sample size, as in
    the Bayesian information criterion (BIC).
    """
    threshold = max(_MIN_CHI_SQUARED, float(np.log(num_toxic_examples)))
    min_share = (
        _MIN_RATIO
        * totals.toxic_texts
        / (_MIN_RATIO * totals.toxic_texts + totals.clean_texts)
    )
    doc_freq = col("toxic_texts") + col("clean_texts")
    chi_squared = 2 * sum(
        when(col(name) > 0, col(name) * log(col(name) / (doc_freq * share))).otherwise(
            0
        )
        for name, share in {
            "toxic_texts": min_share,
            "clean_texts": 1 - min_share,
        }.items()
    )
    is_significant = (col("toxic_texts") > doc_freq * min_share) & (
        chi_squared >= threshold
    )
    return when(is_significant, chi_squared)


def _add_stem_counts(counts: DataFrame, significance: Column) -> DataFrame:
    """Append counts aggregated by stem, so that rare inflections can share a marker."""
    rare_words = counts.filter(
        significance.isNull() & (length("word") >= _STEM_LETTERS)
    )
    stem = concat(left("word", lit(_STEM_LETTERS)), lit("*"))
    return counts.union(rare_words.groupBy(stem).sum(*counts.columns[1:]))


def _build_log_odds_model(
    markers: list[Row], totals: Row, prior_count: float
) -> ToxicityModel:
    def log_odds(toxic_count: float, clean_count: float) -> float:
        prior = prior_count / (totals.toxic_uses + totals.clean_uses)
        rates = (
            toxic_count / totals.toxic_uses + prior,
            clean_count / totals.clean_uses + prior,
        )
        return float(np.log(rates[0] / rates[1]))

    markers = [row for row in markers if log_odds(row.toxic_uses, row.clean_uses) > 0]
    non_marker_weight = log_odds(
        totals.toxic_uses - sum(row.toxic_uses for row in markers),
        totals.clean_uses - sum(row.clean_uses for row in markers),
    )
    weights = {row.word: log_odds(row.toxic_uses, row.clean_uses) for row in markers}
    return ToxicityModel(weights, non_marker_weight)


def _calibrate_model(model: ToxicityModel, scored_df: DataFrame) -> ToxicityModel:
    """Fit the rate and calibration curve from labels and ``surprises`` computed at a rate of 1."""
    clean_table = (
        scored_df.filter(col("label") == 0)
        .select(array_max("surprises"), "weight")
        .toArrow()
    )
    max_scores, weights = (
        column.fill_null(-np.inf).to_numpy() for column in clean_table.columns
    )
    rate = _fit_gumbel_rate(max_scores, weights) or -model.other_words
    surprise = aggregate(
        "surprises", lit(0.0), lambda acc, x: acc + greatest(x - np.log(rate), lit(0.0))
    )
    histogram = (
        scored_df.groupBy(F.round(log1p(surprise), 2), "label").sum("weight").toArrow()
    )
    bins, labels, counts = (column.to_numpy() for column in histogram.columns)
    return replace(
        model,
        rate=rate,
        calibration=_fit_calibration_curve(np.expm1(bins), labels, counts),
    )


def _fit_gumbel_rate(max_scores: np.ndarray, weights: np.ndarray) -> float | None:
    """Fit P(max < x) = exp(-rate * exp(-x)) to clean texts' maximum scores minus log(length).

    Most clean texts have no passage, and the top-scoring ones are often mislabelled, so the rate is
    estimated at each score and the median is returned. Estimates above 1 imply more passages than
    the log-odds allow and are discarded. Return None if no estimate remains.
    """
    order = np.lexsort([weights, -max_scores])[: np.isfinite(max_scores).sum()]
    tail_probs = (np.cumsum(weights[order]) - weights[order] / 2) / weights.sum()
    log_rates = max_scores[order] + np.log(-np.log1p(-tail_probs))
    valid_log_rates = log_rates[log_rates <= 0]
    return float(np.exp(np.median(valid_log_rates))) if len(valid_log_rates) else None


def _fit_calibration_curve(
    surprise: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> Calibration:
    """Grid-search for the maximum-likelihood curve, given example counts by surprise and label."""

    def log_likelihood(curve: Calibration) -> float:
        toxic_probs = curve.probability(surprise)
        return round(
            counts @ np.log(np.where(labels == 1, toxic_probs, 1 - toxic_probs)), 6
        )

    midpoints = np.arange(0.5, 6, 0.05).tolist()
    grid = product(
        midpoints, (2, 4, 8, 16), (0.001, 0.01, 0.03, 0.1), (0.999, 0.97, 0.9)
    )
    return max((Calibration(*params) for params in grid), key=log_likelihood)
