"""Score documents by their probability under a unigram subword language model.

Each text is tokenized into words, with A-Z lowercased, followed by one end token. The model samples
pieces independently until the end token, so a text's probability is the sum over all of its
segmentations. Pieces never cross word boundaries, so that sum can be computed per word.

A word-frequency baseline is also scored, for comparison with the subword model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from stridelake.llm.lattice import Lattice, PieceTable
from stridelake.llm.tasks import (
    list_array,
    broadcast_model,
    map_slices,
    per_text,
    iter_slices,
    stored,
    struct_array,
)
from stridelake.llm.texts import (
    WHITESPACE_BYTES,
    Texts,
    to_bytes_list,
    lengths_to_offsets,
)
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import checkpoint

register_pickle_by_value(__name__)

# Additive smoothing for the baseline, applied to every word count, including unseen words.
SMOOTHING = 0.5

_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class WordCounts:
    """Word frequencies and corpus totals.

    ``words`` holds each word's frequency in the training texts (``count``) and in all texts
    (``uses``). ``tokens`` and ``kinds`` are the total and distinct token counts of the training
    texts, including the end token. The ``uses`` field is the total token count of all texts.
    """

    words: DataFrame
    uses: int
    texts: int
    tokens: int
    kinds: int


def count_words(documents: DataFrame, training: Column) -> WordCounts:
    """Count every word in the corpus.

    Rows where ``training`` is false or null are excluded from the training counts. Duplicate rows
    are counted each time. The counts are materialized as a table in the shared folder.
    """

    def count_batch(texts: Texts, batch: pa.RecordBatch) -> dict:
        words = texts.lowered().words
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        vocab_size = len(words.distinct)
        counts = np.bincount(
            words.codes[is_training[words.owners]], minlength=vocab_size
        )
        # Represent the end token as the empty word, which cannot collide with a real word.
        return {
            "word": pa.concat_arrays(
                [words.distinct.cast(pa.binary()), pa.array([b""])]
            ),
            "count": np.append(counts, is_training.sum()),
            "uses": np.append(
                np.bincount(words.codes, minlength=vocab_size), len(texts)
            ),
        }

    rows = documents.select("text", coalesce(training, lit(False)).alias("training"))
    by_word = map_slices(
        rows, count_batch, "word binary, count bigint, uses bigint"
    ).groupBy("word")
    words = stored(
        by_word.agg(*[F.sum(name).alias(name) for name in ("count", "uses")]), "words"
    )
    end_count = F.sum(when(length("word") == 0, col("count")))
    totals = words.agg(
        F.sum("uses"), end_count, F.sum("count"), count_if(col("count") > 0)
    ).first()
    return WordCounts(words, *[total or 0 for total in totals])


@dataclass(frozen=True)
class SubwordModel:
    """Natural-log probabilities of the subword pieces and the end token, normalized jointly."""

    table: PieceTable
    log_weights: np.ndarray
    log_end: float

    @classmethod
    def from_weights(
        cls, table: PieceTable, weights: np.ndarray, end_weight: float
    ) -> "SubwordModel":
        total = weights.sum() + end_weight
        return cls(table, np.log(weights / total), float(np.log(end_weight / total)))

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "SubwordModel":
        """Build a model from piece log-probabilities.

        Missing single-byte pieces and the end token are assigned the minimum score.
        """
        min_score = min(scores.values())
        piece_scores = {bytes([value]): min_score for value in range(256)} | {
            piece: score
            for piece, score in scores.items()
            if piece and set(piece.removeprefix(b" ")).isdisjoint(WHITESPACE_BYTES)
        }
        weights = np.exp(list(piece_scores.values()))
        return cls.from_weights(
            PieceTable(list(piece_scores)), weights, float(np.exp(min_score))
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "SubwordModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces, so
        they are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        ]
        scores = np.array([processor.get_score(id_) for id_ in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = [processor.id_to_piece(id_).replace("▁", " ").encode() for id_ in ids]
        return cls.from_scores(dict(zip(pieces, scores)))

    def lattice(self, words: list[bytes]) -> Lattice:
        return Lattice(self.table, self.log_weights, words)

    def adapted_to(
        self, counts: WordCounts, iterations: int = 2, prior_strength: float = 1_000
    ) -> "SubwordModel":
        """Return a model with the same pieces, refitted to all training words.

        Uses expectation-maximisation (EM). The current weights act as a prior worth
        ``prior_strength`` pseudocounts in total, so no text gets zero probability.
        """
        prior = prior_strength * np.exp(self.log_weights)
        prior_end = prior_strength * np.exp(self.log_end)
        words = counts.words.filter((col("count") > 0) & (length("word") > 0))
        model = self
        for _ in range(iterations):
            piece_counts = _expected_piece_counts(words, model)
            model = SubwordModel.from_weights(
                self.table, prior + piece_counts, prior_end + counts.texts
            )
        return model


def _expected_piece_counts(words: DataFrame, model: SubwordModel) -> np.ndarray:
    model_bc = broadcast_model(words.sparkSession, model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model_bc.value.log_weights))
        for batch in batches:
            for row_slice in iter_slices(batch["word"]):
                lattice = model_bc.value.lattice(
                    to_bytes_list(batch["word"][row_slice])
                )
                counts += lattice.expected_uses(batch["count"][row_slice].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = words.select("word", "count").mapInArrow(
        run_e_step, "piece bigint, uses double"
    )
    piece_ids, counts = partial_counts.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(model.log_weights))


def score_documents(
    documents: DataFrame,
    model: SubwordModel,
    counts: WordCounts,
    max_common_words: int = 250_000,
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score for every input row, regardless of id.

    ``score`` and ``base_score`` are the text's log10 probability under the model and the baseline.
    ``n_known`` counts the tokens seen in training. An empty or null text has only the end token.

    Up to ``max_common_words`` of the most frequent short words are scored once and broadcast. Only
    the remaining words are shuffled to join with their counts, which avoids skew from hot keys. The
    shuffle also co-locates a rare word's occurrences, so its lattice is built roughly once too.
    """
    model_bc = broadcast_model(documents.sparkSession, model)

    def score_words(words: Texts) -> pa.Array:
        encoded = pc.dictionary_encode(words.array)
        lattice = model_bc.value.lattice(to_bytes_list(encoded.dictionary))
        return pa.array(lattice.log_probabilities).take(encoded.indices)

    count = zeroifnull("count")
    # Contribution of one word occurrence to each per-document sum.
    terms = {
        "known": (count > 0).cast("double"),
        "log_count": log10(count + SMOOTHING),
        "log_spelt": per_text("word", score_words, "double"),
    }
    # At most 64 * max_common_words words pass this filter, regardless of corpus size.
    frequent_words = counts.words.filter(
        col("uses") > counts.uses / (64 * max_common_words)
    )
    short_words = frequent_words.filter(length("word") <= _MAX_COMMON_WORD_LENGTH)
    # Checkpoint first, or Spark would move the UDF between the sort and limit and lose the order.
    top_words = checkpoint(
        short_words.orderBy(desc("uses"), "word").limit(max_common_words)
    )
    common_lookup = top_words.withColumns(terms).select("word", *terms).toArrow()
    common_lookup = broadcast_model(documents.sparkSession, common_lookup)
    schema = ", ".join(
        [*[f"{name} double" for name in terms], "words bigint, rare array<binary>"]
    )
    common_sums = per_text(
        "text", lambda texts: _sum_common_words(texts, common_lookup.value), schema
    )
    rows = documents.select("doc_id", common_sums.alias("sums")).select(
        "doc_id", "sums.*"
    )
    rows = stored(rows.withColumn("row", monotonically_increasing_id()), "scores")
    rare_sums = (
        rows.select("row", explode("rare").alias("word"))
        .join(counts.words.hint("merge"), "word", "left")
        .withColumns(terms)
        .groupBy("row")
        .agg(*[F.sum(name).alias(f"rare_{name}") for name in terms])
    )
    n_known, log_count, log_prob = (
        col(name) + zeroifnull(f"rare_{name}") for name in terms
    )
    n_tokens = col("words") + 1
    log_end = float(np.log10(counts.texts + SMOOTHING))
    log_total = float(np.log10(counts.tokens + SMOOTHING * (counts.kinds + 1)))
    return rows.join(rare_sums, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (n_known.cast("bigint") + int(counts.texts > 0)).alias("n_known"),
        (log_count + log_end - n_tokens * log_total).alias("base_score"),
        ((log_prob + model.log_end) / float(np.log(10))).alias("score"),
    )


def _sum_common_words(texts: Texts, lookup: pa.Table) -> pa.Array:
    """Return each text's summed lookup terms, word count, and words missing from ``lookup``."""
    words = texts.lowered().words
    indices = (
        pc.index_in(words.distinct, lookup["word"])
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    terms = lookup.column_names[1:]
    sums = {name: words.total(np.append(lookup[name], 0)[indices]) for name in terms}
    rare_words = words.distinct.take(words.codes[indices < 0]).cast(pa.binary())
    rare_words = list_array(lengths_to_offsets(indices < 0)[words.bounds], rare_words)
    return struct_array(sums | {"words": words.per_text, "rare": rare_words})
