"""Hard negative mining: find rows with a different label that score close to an anchor's positives.

Anchors are partitioned into trees, trees into batches (``grove``) and candidates into blocks, all
of bounded size. Each task scores one anchor batch against one block. The first pass finds the
positives, whose scores define the score windows for negatives; it replicates a candidate only to
batches that contain its label. The second pass traverses each tree (see ``anchor_tree``). Tasks
emit only their top-k rows, and the result is identical to scoring all pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from stridelake.llm.anchor_tree import (
    ScoreWindow,
    top_k_indices,
    cast_to_exact_dtype,
    to_padded_matrices,
    score_candidates_along_tree,
    build_spanning_tree,
)
from stridelake.llm.ranking import rank_within_groups
from stridelake.llm.tasks import stored
from stridelake.operators.lookups import left_join_salted
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import staging_area

register_pickle_by_value(__name__)

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")
_MIN_BLOCK_SIZE = 1_024
_SALTS_PER_LABEL = 1_024


@dataclass(frozen=True)
class MiningConfig:
    """How many top same-label ``positives`` to mine per anchor, and ``negatives`` per positive.

    Negatives score between ``lowest_percent`` and ``highest_percent`` of the positive's score. Each
    component x is quantized to ``floor(scale * x)``, so scores are integers and results do not
    depend on summation order.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100
    scale: int = 256

    def window(self, positive_score: int) -> ScoreWindow:
        low = self.lowest_percent * positive_score
        high = self.highest_percent * positive_score
        return -(-low // 100), high // 100


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tree_size: int = 4_096,
    block_size: int = 32_768,
    trees_per_batch: int = 4,
) -> DataFrame:
    """Return anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; only ``is_anchor`` uses other columns.
    Scores are inner products, ranked descending with ties broken by the smaller id. Rows with a
    null id, label, vector or component, or a non-finite component, are dropped. Short vectors are
    zero-padded. Rows are deduplicated by id, keeping the minimum by label and vector.
    """
    spark = vectors.sparkSession
    with staging_area(spark) as stage:
        quantized = stage(_quantize_vectors(vectors, is_anchor, mining.scale))
        row_count, anchor_count = quantized.agg(
            F.count("*"), count_if("is_anchor")
        ).first()
        trees = _assign_anchor_trees(quantized.filter("is_anchor"), tree_size, stage)
        anchors = stage(
            trees.withColumn("grove", expr(f"int(tree div {trees_per_batch})"))
        )
        cores = spark.sparkContext.defaultParallelism
        blocks = max(
            math.ceil(row_count / block_size),
            min(cores, row_count // _MIN_BLOCK_SIZE),
            1,
        )
        batch_count = max(math.ceil(anchor_count / (tree_size * trees_per_batch)), 1)
        run_search = partial(_search_tiles, blocks, mining)
        candidates = quantized.drop("is_anchor")
        replicated = candidates.withColumn("grove", _explode_range(batch_count))

        by_label = (
            _replicate_candidates_by_label(candidates, anchors)
            if batch_count > 1
            else replicated
        )
        matches = run_search(anchors, by_label, _search_positives, _POSITIVE_COLUMNS)
        positives = _top_k_per_group(matches, "positive", mining.positives)
        positives_agg = collect_list(struct("positive_id", "positive_score")).alias(
            "positives"
        )
        per_anchor = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
            positives_agg
        )
        with_positives = anchors.join(per_anchor, "vec_id", "left")
        matches = run_search(
            with_positives, replicated, _search_negatives, _NEGATIVE_COLUMNS
        )
        columns = ["anchor_id", "positive_id", "rank", "negative_id"]
        columns += ["positive_score", "negative_score"]
        return stored(
            _top_k_per_group(matches, "negative", mining.negatives).select(*columns),
            "negatives",
        )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda value: F.abs(value) < math.inf)
    row = struct(
        col("label").cast("string").alias("label"),
        transform(components, lambda value: floor(value * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return (
        vectors.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
    )


def _assign_anchor_trees(
    anchors: DataFrame, tree_size: int, stage: Callable
) -> DataFrame:
    """Group anchors that are likely to be similar into trees, adding ``tree`` and ``parent_id``."""

    def add_parent_ids(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("vec_id")
        parents = build_spanning_tree(*to_padded_matrices(tree["vector"]))
        parent_ids = tree["vec_id"].take(pa.array(parents, mask=parents < 0))
        return tree.append_column("parent_id", parent_ids)

    signs = transform(F.slice("vector", 1, 24), lambda value: value >= 0)
    keyed = anchors.withColumns({"all": lit(0), "signs": signs})
    ranked = rank_within_groups(keyed, "all", ["label", "signs", "vec_id"], stage)
    tree_id = expr(f"int(position div {tree_size})").alias("tree")
    trees = ranked.select("vec_id", "label", "vector", tree_id)
    schema = f"{trees.schema.toNullable().toDDL()}, parent_id bigint"
    return trees.groupBy("tree").applyInArrow(add_parent_ids, schema)


def _replicate_candidates_by_label(
    candidates: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Replicate each candidate to every anchor batch (``grove``) that contains its label.

    Anchors are sorted by label, so those batches form a contiguous range.
    """
    bounds = F.min("grove").alias("first"), F.max("grove").alias("last")
    salt = pmod(xxhash64("vec_id"), lit(_SALTS_PER_LABEL))
    joined = left_join_salted(
        candidates, anchors.groupBy("label").agg(*bounds), ["label"], salt
    )
    return joined.select(
        *candidates.columns, explode(sequence("first", "last")).alias("grove")
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


class _Tile:
    """An anchor batch and a block of candidates sorted by id, with integer-encoded labels."""

    def __init__(self, batch: pa.Table, block: pa.Table):
        self.grove, block = batch, block.sort_by("vec_id")
        self.anchors, self.candidates = cast_to_exact_dtype(
            *to_padded_matrices(batch["vector"], block["vector"])
        )
        self.anchor_ids = batch["vec_id"].to_numpy()
        self.ids = block["vec_id"].to_numpy()
        labels = pc.unique(batch["label"])
        self.anchor_labels, self.labels = (
            _lookup_indices(table["label"], labels) for table in (batch, block)
        )


def _lookup_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _search_positives(tile: _Tile, mining: MiningConfig) -> Iterator[tuple]:
    for label in np.unique(tile.anchor_labels):
        ids = tile.ids[tile.labels == label]
        candidates = tile.candidates[tile.labels == label]
        for anchor in np.flatnonzero(tile.anchor_labels == label):
            scores = candidates @ tile.anchors[anchor]
            top_k = top_k_indices(scores, mining.positives + 1)
            top_k = top_k[ids[top_k] != tile.anchor_ids[anchor]]
            yield tile.anchor_ids[anchor], ids[top_k], scores[top_k]


def _search_negatives(tile: _Tile, mining: MiningConfig) -> Iterator[tuple]:
    positives = [entries or [] for entries in tile.grove["positives"].to_pylist()]
    windows = [
        [mining.window(row["positive_score"]) for row in entries]
        for entries in positives
    ]
    parents = _lookup_indices(tile.grove["parent_id"], pa.array(tile.anchor_ids))
    traversal = score_candidates_along_tree(
        tile.anchors, parents, windows, tile.candidates
    )
    for anchor, rows, scores in traversal:
        eligible = np.flatnonzero(
            scores >= min((low for low, _ in windows[anchor]), default=0)
        )
        eligible = eligible[tile.labels[rows[eligible]] != tile.anchor_labels[anchor]]
        ids = tile.ids[rows[eligible]]
        scores = scores[eligible]
        for positive, (low, high) in zip(positives[anchor], windows[anchor]):
            in_window = np.flatnonzero((scores >= low) & (scores <= high))
            top_k = in_window[top_k_indices(scores[in_window], mining.negatives)]
            yield tile.anchor_ids[anchor], *positive.values(), ids[top_k], scores[top_k]


def _search_tiles(
    blocks: int,
    mining: MiningConfig,
    anchors: DataFrame,
    candidates: DataFrame,
    search: Callable[[_Tile, MiningConfig], Iterator[tuple]],
    columns: tuple[str, ...],
) -> DataFrame:
    """Run ``search`` on each tile and expand the scalars and arrays it yields into rows."""

    def search_tile(batch: pa.Table, block: pa.Table) -> pa.Table:
        results = (
            search(_Tile(batch, block), mining) if len(batch) and len(block) else []
        )
        parts = [np.array(np.broadcast_arrays(*values), np.int64) for values in results]
        stacked = np.hstack([np.empty((len(columns), 0), np.int64), *parts])
        return pa.table(dict(zip(columns, stacked)))

    block = pmod(xxhash64("vec_id"), lit(blocks)).cast("int")
    left = anchors.withColumn("block", _explode_range(blocks)).groupBy("grove", "block")
    right = candidates.withColumn("block", block).groupBy("grove", "block")
    return left.cogroup(right).applyInArrow(
        search_tile, ", ".join(f"{c} bigint" for c in columns)
    )


def _top_k_per_group(df: DataFrame, role: str, k: int) -> DataFrame:
    """Rank by ``role`` score and keep the top ``k``, grouping by all but the last two columns."""
    order = desc(f"{role}_score"), f"{role}_id"
    rank = row_number().over(Window.partitionBy(*df.columns[:-2]).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)
