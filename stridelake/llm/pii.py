"""PII detection and redaction using regexes for fixed formats and a trained tagger for the rest.

The tagger is a conditional random field (CRF) over the word shapes in each line. It detects PII the
regexes do not cover: names and birth dates following a context cue, street addresses, national
phone numbers, obfuscated email addresses, account and identity numbers, and access tokens.
"""

import ipaddress
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    count_if,
    explode,
    isnotnull,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from stridelake.llm.crf import LinearChainCRF, fit_crf
from stridelake.llm.examples import sample_by_hash
from stridelake.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    is_card,
    is_phone,
    find_pattern_spans,
)
from stridelake.llm.tasks import broadcast_model, per_text
from stridelake.llm.texts import Texts, to_bytes_list, lengths_to_offsets
from stridelake.llm.word_shapes import Alphabet, Words
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Context window for each attribute, as offsets from the current word within the same line.
FEATURE_TEMPLATES = {
    "word": (-3, -2, -1, 0, 1, 2),
    "shape": (-2, -1, 0, 1, 2),
    "full_shape": (-1, 0, 1),
    "classes": (0,),
    "size": (0,),
    "repeats": (0, 1),
    "before": (0,),
    "after": (-1, 0),
}

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
# Values seen fewer times than this in the training examples are treated as out of vocabulary.
_MIN_FEATURE_COUNT = 3
_WORDS_PER_BATCH = 150_000


@dataclass(frozen=True)
class Vocabulary:
    """Known values of each word attribute.

    Each feature template also reserves ids for unknown values and for positions outside the line.
    """

    values: dict[str, np.ndarray]

    @classmethod
    def of(cls, words: Words) -> "Vocabulary":
        value_counts = {
            name: np.unique(words.attributes[name], return_counts=True)
            for name in FEATURE_TEMPLATES
        }
        return cls(
            {
                name: values[counts >= _MIN_FEATURE_COUNT]
                for name, (values, counts) in value_counts.items()
            }
        )

    def __len__(self) -> int:
        return sum(
            (len(self.values[name]) + 2) * len(window)
            for name, window in FEATURE_TEMPLATES.items()
        )

    def features(
        self, words: Words, first_word: int, line_lengths: np.ndarray
    ) -> np.ndarray:
        """Return feature ids for consecutive lines starting at word index ``first_word``."""
        num_words = line_lengths.sum()
        line_offsets = lengths_to_offsets(line_lengths)
        words_before = np.arange(num_words) - np.repeat(line_offsets[:-1], line_lengths)
        words_after = np.repeat(line_lengths, line_lengths) - words_before - 1
        feature_ids, base_id = [], 0
        for name, window in FEATURE_TEMPLATES.items():
            vocab = self.values[name]
            values = words.attributes[name][first_word : first_word + num_words]
            codes = (
                pc.index_in(values, pa.array(vocab)).fill_null(len(vocab)).to_numpy()
            )
            for offset in window:
                is_outside_line = (
                    words_after < offset if offset > 0 else words_before < -offset
                )
                feature_ids.append(
                    np.where(is_outside_line, len(vocab) + 1, np.roll(codes, -offset))
                    + base_id
                )
                base_id += len(vocab) + 2
        return np.array(feature_ids)


@dataclass(frozen=True)
class PiiTagger:
    """PII tagger that processes each full text independently, without a shuffle.

    Null texts are treated as empty. Tags use BIO encoding: 0 is outside any span, and kind n uses
    2n + 1 for the beginning of a span and 2n + 2 for the inside.
    """

    kinds: tuple[str, ...]
    vocabulary: Vocabulary
    chain: LinearChainCRF
    alphabet: Alphabet = field(default_factory=Alphabet)

    def spans(self, text: Column | str = "text") -> Column:
        """Return PII spans as (kind, start, end, by_pattern) structs, sorted by start and kind.

        Offsets are zero-based, end-exclusive code point indices. All regex matches are included.
        CRF spans are added if no regex match covers them and they pass validation for their kind.
        """
        broadcast_tagger = broadcast_model(SparkSession.active(), self)

        def detect_batch(texts: Texts) -> pa.Array:
            return pa.array(
                broadcast_tagger.value.find(_decode_texts(texts)),
                pa.list_(_SPAN_ARROW_TYPE),
            )

        return per_text(text, detect_batch, _SPANS_SCHEMA)

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
        broadcast_tagger = broadcast_model(SparkSession.active(), self)

        def redact_batch(texts: Texts) -> pa.Array:
            decoded = _decode_texts(texts)
            return pa.array(
                map(_mask_spans, decoded, broadcast_tagger.value.find(decoded)),
                pa.string(),
            )

        return per_text(text, redact_batch, "string")

    def accuracy(self, examples: DataFrame) -> DataFrame:
        """Compute labelled, found and correct span counts, precision and recall for each kind.

        ``examples`` has the same schema as the input to ``fit_pii_tagger``. A span is correct if its
        kind, start and end match a label. ``precision`` is null if nothing was found, and ``recall``
        is null if nothing was labelled. Null spans are ignored and duplicates are counted once.
        """

        def normalize_spans(spans: str) -> Column:
            def normalize_span(span: Column) -> Column:
                bounds = [
                    span[name].cast("bigint").alias(name) for name in ("start", "end")
                ]
                is_complete = isnotnull(span["kind"]) & isnotnull(
                    span["end"] - span["start"]
                )
                return when(is_complete, struct(span["kind"].alias("kind"), *bounds))

            return array_distinct(array_compact(transform(spans, normalize_span)))

        span_sets = {
            "labelled": normalize_spans("spans"),
            "found": normalize_spans("found"),
        }
        span_sets["correct"] = array_intersect(*span_sets.values())
        counts = [
            count_if(col("pos") == index).alias(name)
            for index, name in enumerate(span_sets)
        ]
        return (
            examples.select("spans", self.spans().alias("found"))
            .select(posexplode(array(*[spans["kind"] for spans in span_sets.values()])))
            .select("pos", explode("col").alias("kind"))
            .groupBy("kind")
            .agg(*counts)
            .withColumn("precision", try_divide("correct", "found"))
            .withColumn("recall", try_divide("correct", "labelled"))
        )

    def find(self, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Detect PII in a local batch of texts, with the same results as ``spans``."""
        words = Words(texts, self.alphabet)
        crf_spans = [[] for _ in texts]
        for row_index, span in self._tagged(words):
            if _is_plausible(span.kind, texts[row_index][span.start : span.end]):
                crf_spans[row_index].append(
                    _include_opening_bracket(span, texts[row_index])
                )
        return [
            self._merged(find_pattern_spans(text), spans)
            for text, spans in zip(texts, crf_spans)
        ]

    def _tagged(self, words: Words) -> Iterator[tuple[int, Span]]:
        line_lengths = words.line_lengths
        line_offsets = lengths_to_offsets(line_lengths)
        tags = np.zeros(len(words.starts), np.int64)
        batch_starts = np.flatnonzero(
            np.diff(line_offsets[:-1] // _WORDS_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(line_lengths)]):
            features = self.vocabulary.features(
                words, line_offsets[start], line_lengths[start:end]
            )
            tags[line_offsets[start] : line_offsets[end]] = self.chain.decode(
                features, line_lengths[start:end]
            )
        kind_ids = (tags - 1) // 2
        is_boundary = (tags % 2 == 1) | (kind_ids != np.roll(kind_ids, 1))
        is_boundary[line_offsets[:-1]] = True
        span_starts = np.flatnonzero(is_boundary & (tags > 0))
        is_span_end = np.roll(is_boundary, -1) & (tags > 0)
        spans = (
            words.owners[span_starts],
            kind_ids[span_starts],
            words.starts[span_starts],
            words.ends[is_span_end],
        )
        for row_index, kind_id, start, end in np.transpose(spans).tolist():
            yield row_index, Span(self.kinds[kind_id], start, end)

    def _merged(self, pattern_spans: list[Span], crf_spans: list[Span]) -> list[tuple]:
        pattern_spans = sorted(pattern_spans, key=lambda span: span.start)
        starts = [span.start for span in pattern_spans]
        max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
        uncovered_spans = [
            span
            for span in crf_spans
            if max_ends[bisect_right(starts, span.start)] < span.end
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in uncovered_spans
        ]
        return sorted(
            spans, key=lambda span: (span[1], self.kinds.index(span[0]), span[2])
        )


def fit_pii_tagger(
    examples: DataFrame, max_examples: int = 10_000, epochs: int = 5
) -> PiiTagger:
    """Train a tagger on up to ``max_examples`` rows, each with a short ``text`` and its ``spans``.

    Each span has an arbitrary kind name, a start and an end, and labels every word it overlaps. Null
    texts and spans are ignored. Without labelled spans, the tagger returns only regex matches.
    """
    valid_examples = examples.select("text", "spans").dropna(subset="text")
    rows = (
        sample_by_hash(valid_examples, "text", max_examples, valid_examples.count())
        .toArrow()
        .to_pylist()
    )
    labelled_spans = [
        (row_index, Span(span["kind"], span["start"], span["end"]))
        for row_index, row in enumerate(rows)
        for span in row["spans"] or []
        if span and None not in span.values()
    ]
    kinds = tuple(
        dict.fromkeys(
            [*PATTERN_KINDS, *sorted(span.kind for _, span in labelled_spans)]
        )
    )
    words = Words([row["text"] for row in rows], alphabet := Alphabet())
    tags = np.zeros(len(words.starts), np.int64)
    row_offsets = np.searchsorted(words.owners, np.arange(len(rows) + 1))
    for row_index, span in labelled_spans:
        word_indices = np.arange(row_offsets[row_index], row_offsets[row_index + 1])
        overlapping = word_indices[
            (words.ends[word_indices] > span.start)
            & (words.starts[word_indices] < span.end)
        ]
        tags[overlapping] = 2 * kinds.index(span.kind) + 2
        tags[overlapping[:1]] -= 1
    vocabulary = Vocabulary.of(words)
    line_lengths = words.line_lengths
    features = vocabulary.features(words, 0, line_lengths)
    allowed_transitions = _allowed_bio_transitions(len(kinds))
    crf = fit_crf(
        features, tags, line_lengths, len(vocabulary), allowed_transitions, epochs
    )
    return PiiTagger(kinds, vocabulary, crf, alphabet)


def _allowed_bio_transitions(num_kinds: int) -> np.ndarray:
    """Return the BIO transition mask, with the start state in the last row.

    An inside tag may only follow a begin or inside tag of the same kind.
    """
    prev_tag, next_tag = np.ogrid[: 2 * num_kinds + 2, : 2 * num_kinds + 1]
    return (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )


def _decode_texts(texts: Texts) -> list[str]:
    return [text.decode("utf-8", "replace") for text in to_bytes_list(texts.array)]


def _is_plausible(kind: str, value: str) -> bool:
    """Apply kind-specific validation, since word shape alone cannot identify invalid numbers."""
    if kind == "ip":
        try:
            ipaddress.ip_address(value)
        except ValueError:
            return False
    if kind == "phone" and value.startswith("+"):
        return is_phone(value)
    return kind != "card" or is_card(value)


def _include_opening_bracket(span: Span, text: str) -> Span:
    omits_bracket = (
        text[span.start - 1 : span.start] == "(" and ")" in text[span.start : span.end]
    )
    return span._replace(start=span.start - omits_bracket)


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
