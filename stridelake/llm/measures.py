"""Count-based text statistics, each computed lazily.

A word is a run of bytes not in ``WHITESPACE_BYTES``. Lines are delimited by line feeds.
"""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from stridelake.llm.shingles import mix64, compute_shingle_hashes
from stridelake.llm.tasks import per_text, struct_array
from stridelake.llm.texts import (
    WHITESPACE_BYTES,
    UTF8_CONTINUATION_BYTES,
    Runs,
    Texts,
    expand_ranges,
    segmented_sum,
)
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def _count_word_chars(texts: Texts) -> np.ndarray:
    return np.diff(texts.offsets) - texts.count(
        WHITESPACE_BYTES + UTF8_CONTINUATION_BYTES
    )


def _count_distinct_words(texts: Texts) -> np.ndarray:
    return np.bincount(texts.words.once_per_text()[0], minlength=len(texts))


def _count_short_words(texts: Texts) -> np.ndarray:
    """Count words of up to three bytes, which in prose are mostly function words."""
    words = texts.words
    return segmented_sum(words.ends - words.starts <= 3, words.bounds)


def _count_consecutive_repeats(texts: Texts) -> np.ndarray:
    """Count words that repeat the immediately preceding word."""
    words = texts.words
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return segmented_sum(is_repeat, words.bounds)


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines = Runs(texts, b"\n")
    distinct_lines = Texts(lines.distinct)
    is_non_blank = distinct_lines.count(WHITESPACE_BYTES) < np.diff(
        distinct_lines.offsets
    )
    text_indices, codes = lines.once_per_text()
    distinct_counts = np.bincount(
        text_indices[is_non_blank[codes]], minlength=len(texts)
    )
    return segmented_sum(is_non_blank[lines.codes], lines.bounds) - distinct_counts


def _count_repeated_ngram_words(texts: Texts) -> np.ndarray:
    """Count words covered by an 8-gram that repeats in the text, including its first occurrence."""
    words = texts.words
    starts = expand_ranges(
        words.bounds[:-1], np.maximum(words.per_text - REPEAT_WINDOW + 1, 0)
    )
    text_word_hashes = mix64(words.owners << 32 | words.codes)
    ngram_hashes = compute_shingle_hashes(words, text_word_hashes, REPEAT_WINDOW)[
        starts
    ]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return segmented_sum(is_covered, words.bounds)


MEASURES = {
    "n_words": lambda texts: texts.words.per_text,
    "word_chars": _count_word_chars,
    "n_symbols": lambda texts: texts.count(SYMBOLS),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_ngram_words,
    "n_lines": lambda texts: texts.count(b"\n") + 1,
    "n_capitals": lambda texts: texts.count(string.ascii_uppercase.encode()),
    "n_digits": lambda texts: texts.count(string.digits.encode()),
    "n_stops": lambda texts: texts.count(b".,;:"),
    "n_exclamations": lambda texts: texts.count(b"!?"),
    "n_short_words": _count_short_words,
    "n_distinct_words": _count_distinct_words,
    "n_stutters": _count_consecutive_repeats,
}

# Preprocessing steps that run once per batch, and the measures that depend on each.
_DISTINCT_WORD_MEASURES = {"n_repeat_words", "n_distinct_words", "n_stutters"}
PREREQUISITES = {
    "split": (
        lambda texts: texts.words,
        {"n_words", "n_short_words", *_DISTINCT_WORD_MEASURES},
    ),
    "number": (lambda texts: texts.words.codes, _DISTINCT_WORD_MEASURES),
}
# Compact the batch once filtered-out texts exceed this fraction of its bytes.
_MIN_PRUNE_FRACTION = 0.1


def with_prerequisites(names: Iterable[str]) -> set[str]:
    """Return the given measure names plus the ``PREREQUISITES`` they depend on."""
    return {*names} | {
        step for step, (_, dependents) in PREREQUISITES.items() if dependents & {*names}
    }


class Measures:
    """Lazily computed ``MEASURES`` for a batch of texts, keyed by name and cached in ``known``."""

    def __init__(self, texts: Texts):
        self._texts = texts
        self._wanted = np.ones(len(texts), bool)
        self.known: dict[str, np.ndarray] = {}

    @property
    def texts(self) -> Texts:
        self._shed(0)
        return self._texts

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self._shed(_MIN_PRUNE_FRACTION)
            self.known[name] = MEASURES[name](self._texts)[self._wanted]
        return self.known[name]

    def keep(self, mask: np.ndarray) -> None:
        """Filter the batch to the texts selected by ``mask``, preserving their cached measures."""
        self._wanted[self._wanted.nonzero()] = mask
        self.known = {name: values[mask] for name, values in self.known.items()}

    def _shed(self, min_fraction: float) -> None:
        sizes = np.diff(self._texts.offsets) + 1
        if sizes[~self._wanted].sum() > min_fraction * sizes.sum():
            self._texts, self._wanted = (
                self._texts.only(self._wanted),
                self._wanted[self._wanted],
            )


def measure_fields(names: Iterable[str]) -> list[str]:
    return [f"{name} bigint" for name in names]


def compute_measures(text: Column | str) -> Column:
    """Return a struct column with all ``MEASURES`` for each text."""

    def measure_batch(texts: Texts) -> pa.Array:
        return struct_array(
            {name: measure_fn(texts) for name, measure_fn in MEASURES.items()}
        )

    return per_text(text, measure_batch, ", ".join(measure_fields(MEASURES)))
