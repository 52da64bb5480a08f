"""Score document quality with a small, interpretable rule ensemble trained on text statistics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, log1p

from stridelake.llm.examples import labelled_examples
from stridelake.llm.measures import compute_measures
from stridelake.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

MIN_QUALITY = 0.3

# Maps each ratio feature to its (numerator, denominator) measures.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def compute_text_statistics(text: Column | str) -> dict[str, Column]:
    """Return word count, lexical diversity and ``RATIOS`` as doubles; all 0 for empty text."""
    counts = compute_measures(text)
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    # Use Herdan's index because, unlike the type-token ratio, it doesn't drop with text length.
    lexical_diversity = log1p(counts["n_distinct_words"]) / log1p(
        greatest(counts["n_words"], lit(1))
    )
    return {
        "words": counts["n_words"].cast("double"),
        "word_variety": lexical_diversity,
    } | ratios


@dataclass(frozen=True)
class QualityClassifier:
    """Shuffle-free quality classifier. ``print(classifier.rules)`` shows the fitted rules."""

    rules: RuleEnsemble

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null text is treated as empty."""
        return self.rules.probability(compute_text_statistics(text))

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_QUALITY
    ) -> DataFrame:
        """Score rows independently and return those scoring at least ``min_score``, unchanged."""
        return documents.where(self.score() >= min_score)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    sparsity: float = 0.05,
) -> QualityClassifier:
    """Train on at most ``max_examples`` documents; ``labels`` has doc_id and label (1 = good).

    Only text statistics, not the texts, are collected to the driver. Near duplicates count as one
    example if their labels agree; otherwise each counts towards its own label. With no training
    examples, every text scores 0.5.
    """
    features = compute_text_statistics("text")
    with labelled_examples(documents, labels, max_examples) as examples:
        sample = examples.withColumns(features).drop("text").toArrow()
    sample = sample.to_pandas().sort_values(sample.column_names)
    targets, sample_weights = (sample[name].to_numpy() for name in ("label", "weight"))
    rules = fit_rule_ensemble(
        sample[list(features)], targets, trees, depth, sparsity, sample_weights
    )
    return QualityClassifier(rules)
