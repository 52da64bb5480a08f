"""Size-bounded sampling of training examples."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stridelake.llm.collisions import SimilarityConfig
from stridelake.llm.shingles import ShingleSets
from stridelake.llm.tasks import list_array, map_slices, per_text, text_bytes
from stridelake.llm.texts import Texts
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import staging_area

register_pickle_by_value(__name__)

_DUPLICATE_SIMILARITY = SimilarityConfig()
_BANDS, _KEYS_PER_BAND = 6, 2


def sample_by_hash(
    df: DataFrame, id_column: str, limit: int, row_count: int
) -> DataFrame:
    """Return up to ``limit`` of ``row_count`` rows with the lowest id hashes, ordered by hash.

    High hashes are filtered map-side; otherwise every task would send ``limit`` rows to one task.
    """
    hash_fraction = shiftrightunsigned(xxhash64(id_column), 1) / 2.0**63
    candidates = df.filter(hash_fraction * row_count < 2 * limit + 100)
    return candidates.orderBy(hash_fraction, id_column).limit(limit)


@contextmanager
def labelled_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> Iterator[DataFrame]:
    """Yield (doc_id, text, label, weight) for all rows of at most ``limit`` ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, null ids and ids with
    conflicting labels are ignored. Near duplicates with the same label, verified on their shingles,
    share a total weight of 1, so that a heavily duplicated text cannot bias the model towards its
    wording. Every other row has weight 1, including a near duplicate with the opposite label.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    row_key = struct("doc_id", xxhash64("text"), monotonically_increasing_id())
    with staging_area(documents.sparkSession) as stage:
        valid_labels = stage(valid_labels)
        sampled_labels = sample_by_hash(
            valid_labels, "doc_id", limit, valid_labels.count()
        )
        sample = stage(
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels.select("doc_id", "label")), "doc_id")
            .withColumns(
                {
                    "bands": per_text("text", _compute_lsh_bands, "array<bigint>"),
                    "row": row_key,
                }
            )
        )
        weighted = sample.join(
            stage(_compute_duplicate_weights(sample, stage)), "row", "left"
        )
        yield weighted.select("doc_id", "text", "label", "weight").fillna(1.0, "weight")


def _compute_duplicate_weights(
    sample: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Weight near duplicates by the inverse of their cluster size.

    Each row is compared with the first row in each of its (label, band) buckets and assigned to
    the earliest verified match.
    """
    bands = sample.select("row", "label", explode("bands").alias("band"))
    buckets = bands.groupBy("label", "band").agg(
        F.min("row").alias("head"), count("*").alias("n")
    )
    pairs = bands.join(buckets.filter(col("n") > 1), ["label", "band"]).select(
        "row", "head"
    )
    pairs = stage(pairs.filter(col("row") != col("head")).distinct())
    head_texts = sample.select(
        col("row").alias("head"), text_bytes("text").alias("other")
    )
    # Each row of the bounded sample has at most one pair per band. Only paired texts are shuffled.
    head_texts = head_texts.join(
        broadcast(pairs.select("head").distinct()), "head", "left_semi"
    )
    text_pairs = (
        sample.select("row", "text")
        .join(broadcast(pairs), "row")
        .join(head_texts, "head")
    )
    verified_pairs = map_slices(
        text_pairs, _verify_near_duplicates, pairs.schema.toDDL()
    )
    duplicates = stage(verified_pairs.groupBy("row").agg(F.min("head").alias("head")))
    members = duplicates.union(duplicates.select("head", "head"))
    members = members.groupBy("row").agg(F.min("head").alias("head"))
    weights = members.groupBy("head").agg((1 / count("*")).alias("weight"))
    return members.join(weights, "head").select("row", "weight")


def _compute_lsh_bands(texts: Texts) -> pa.Array:
    keys = ShingleSets(texts, _DUPLICATE_SIMILARITY.shingle_words).signatures(
        _BANDS * _KEYS_PER_BAND
    )
    return list_array(
        np.arange(len(texts) + 1) * _BANDS, keys.reshape(-1, _KEYS_PER_BAND).sum(1)
    )


def _verify_near_duplicates(texts: Texts, pairs: pa.RecordBatch) -> dict:
    left, right = (
        ShingleSets(t, _DUPLICATE_SIMILARITY.shingle_words)
        for t in (texts, Texts(pairs["other"]))
    )
    sets = [np.split(side.values, side.offsets[1:-1]) for side in (left, right)]
    overlaps = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)]
    )
    duplicates = pairs.filter(
        pa.array(_DUPLICATE_SIMILARITY.is_reached(overlaps, left.sizes, right.sizes))
    )
    return {"row": duplicates["row"], "head": duplicates["head"]}
