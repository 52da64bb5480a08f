"""Near-duplicate document clustering using an inverted index of MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node, which is indexed under each
   (coordinate, value) key of its signature. A match requires a minimum number of key collisions,
   which prunes most nodes. The rest are probed only on their rarest keys (prefix filtering).
2. Each node is compared with one leader, the most central node in its posting lists. This resolves
   a cluster of near-identical documents of any size with one comparison per member.
3. Unresolved posting lists are searched exhaustively in bounded-size tiles, using prefix and skip
   merging (see ``collisions``). Each tile returns a spanning forest instead of all matching pairs.
4. The edges, all verified on full shingle sets, are grouped into connected components.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stridelake.llm.bloom import build_filter, is_in
from stridelake.llm.collisions import SimilarityConfig, find_spanning_edges
from stridelake.llm.components import find_component_roots
from stridelake.llm.shingles import ShingleSets
from stridelake.llm.tasks import list_array, broadcast_model, map_slices, stored
from stridelake.llm.texts import Texts
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import staging_area

register_pickle_by_value(__name__)

BLOCK_SHINGLES = 1_000_000

Materializer = Callable[[DataFrame], DataFrame]


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row.

    Each connected component of near duplicates is identified by its smallest document id, and that
    document is marked ``kept``. Texts without words never match. Matching depends only on the text,
    so duplicate rows get identical results. A component id is null only if the component has no
    non-null id. Each task compares two blocks of about ``block_shingles`` shingles at a time.
    """
    groups = _compute_groups(documents, config, block_shingles)
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate documents to one row per near-duplicate group, preserving all columns.

    Exactly one row with the group's smallest id is retained, even with duplicate rows or null ids.
    Texts without words are always retained. Documents outside any group bypass the shuffle.
    """
    spark = documents.sparkSession
    duplicates = _compute_groups(documents, config, block_shingles).filter(
        col("group_rows") > 1
    )
    canonical_keys = stored(duplicates.select("key", "keeper").distinct(), "duplicates")
    is_candidate = is_in(
        spark, build_filter(canonical_keys, canonical_keys.count()), col("key")
    )
    rows = documents.select(struct("*").alias("row"), _row_key().alias("key"))
    candidates = rows.filter(is_candidate).join(canonical_keys, "key", "left")
    false_positives = candidates.filter(col("keeper").isNull())
    canonical_rows = candidates.filter(col("keeper") == col("key")).dropDuplicates(
        ["key"]
    )
    parts = [
        part.select("row.*")
        for part in (rows.filter(~is_candidate), false_positives, canonical_rows)
    ]
    return parts[0].union(parts[1]).union(parts[2])


def _row_key() -> Column:
    """Build a row key from the document id and text hash. Exact duplicate rows share a key."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _compute_groups(
    documents: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's id, key and shingle count, with its group's id, size and canonical key."""
    rows = documents.select(
        col("doc_id").cast("bigint"), _row_key().alias("key"), "text"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    with staging_area(documents.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(rows, config))
        nodes = materialize(
            sketches.filter(col("n_shingles") > 0)
            .groupBy("fingerprint")
            .agg(
                any_value("signature").alias("signature"),
                F.min(sort_key).alias("first"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        candidate_nodes = materialize(
            _select_candidate_nodes(nodes, config, materialize)
        )
        candidates = materialize(_with_shingle_sets(candidate_nodes, rows, config))
        followers = materialize(_compare_with_leaders(candidates, config, materialize))
        leader_edges = followers.filter("linked").select(
            "node", col("leader").alias("other")
        )
        tile_edges = _search_unresolved_lists(
            followers, candidates, config, block_shingles, materialize
        )

        node_roots = nodes.drop("signature").join(
            find_component_roots(leader_edges.union(tile_edges)), "node", "left"
        )
        node_roots = node_roots.withColumn("root", coalesce("root", "node"))
        group_aggs = F.min("first").alias("first"), F.sum("copies").alias("group_rows")
        groups = materialize(
            node_roots.groupBy("root").agg(*group_aggs).filter(col("group_rows") > 1)
        )
        fingerprint_groups = node_roots.select("fingerprint", "root").join(
            groups, "root"
        )
        labelled = sketches.join(fingerprint_groups, "fingerprint", "left").select(
            "doc_id",
            "key",
            "n_shingles",
            "group_rows",
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            col("first.key").alias("keeper"),
        )
        return stored(labelled, "groups")


def _compute_sketches(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: Texts, batch: pa.RecordBatch) -> dict:
        shingle_sets = ShingleSets(texts, config.shingle_words)
        signature_length = config.signature_length
        offsets = np.arange(len(texts) + 1) * signature_length
        return {
            "doc_id": batch["doc_id"],
            "key": batch["key"],
            "n_shingles": shingle_sets.sizes,
            "fingerprint": shingle_sets.fingerprints(),
            "signature": list_array(
                offsets, shingle_sets.signatures(signature_length).ravel()
            ),
        }

    sketch_schema = "n_shingles bigint, fingerprint binary, signature array<bigint>"
    return map_slices(rows, sketch_batch, f"doc_id bigint, key string, {sketch_schema}")


def _select_candidate_nodes(
    nodes: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Select nodes with enough shared ``keys`` for a match, sorting the keys rarest first.

    ``centrality`` is a node's total collision count. Here and below, aggregates are materialized
    before being joined back, because Spark cannot otherwise split the join's skewed keys.
    """
    postings = nodes.select("node", explode("signature").alias("list"))
    posting_counts = materialize(
        postings.groupBy("list").count().filter(col("count") > 1)
    )
    keys_by_frequency = sort_array(collect_list(struct("count", "list")))["list"]
    return (
        postings.join(posting_counts, "list")
        .groupBy("node")
        .agg(keys_by_frequency.alias("keys"), F.sum("count").alias("centrality"))
        .filter(size("keys") >= config.min_collisions)
        .join(nodes.select("node", "fingerprint", "first.key"), "node")
    )


def _prefix_filter_keys(config: SimilarityConfig) -> Column:
    """Return a key prefix long enough that the prefixes of any two matching nodes overlap."""
    return F.slice("keys", 1, size("keys") - config.min_collisions + 1)


def _with_shingle_sets(
    candidate_nodes: DataFrame, rows: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute candidates' shingle sets. A Bloom filter keeps other texts out of the shuffle."""
    broadcast_filter = broadcast_model(
        rows.sparkSession, build_filter(candidate_nodes, candidate_nodes.count())
    )

    def shingle_batch(texts: Texts, batch: pa.RecordBatch) -> dict:
        candidate_texts = texts.array.filter(
            pa.array(broadcast_filter.value.contains(batch["key"]))
        )
        shingle_sets = ShingleSets(Texts(candidate_texts), config.shingle_words)
        return {
            "fingerprint": pa.array(shingle_sets.fingerprints(), pa.binary()),
            "shingles": list_array(
                shingle_sets.offsets, shingle_sets.values.view(np.int64)
            ),
        }

    shingles = map_slices(
        rows.drop("doc_id"), shingle_batch, "fingerprint binary, shingles array<bigint>"
    )
    joined = candidate_nodes.join(
        shingles.dropDuplicates(["fingerprint"]), "fingerprint"
    )
    return joined.select("node", "keys", "centrality", "shingles")


def _compare_with_leaders(
    candidates: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return each node's leader, whether they match (``linked``), and its prefix, size and weight."""
    rank = struct("centrality", "node").alias("rank")
    postings = candidates.select(
        "node", rank, explode(_prefix_filter_keys(config)).alias("list")
    )
    list_leaders = materialize(
        postings.groupBy("list").agg(F.max("rank").alias("head"))
    )
    best_leader = F.max("head")["node"].alias("leader")
    assignments = (
        postings.drop("rank")
        .join(list_leaders, "list")
        .groupBy("node")
        .agg(best_leader)
    )
    leaders = candidates.select("node", "keys", "shingles").toDF(
        "leader", "its_keys", "its_shingles"
    )

    def array_size(values: Column | str) -> Column:
        return size(values).cast("bigint")

    has_min_collisions = (
        array_size(array_intersect("keys", "its_keys")) >= config.min_collisions
    )
    overlap = when(
        has_min_collisions, array_size(array_intersect("shingles", "its_shingles"))
    ).otherwise(0)
    pairs = (
        candidates.join(assignments, "node")
        .join(leaders, "leader")
        .withColumn("overlap", overlap)
    )
    is_linked = config.is_reached(
        col("overlap"), array_size("shingles"), array_size("its_shingles")
    )
    return pairs.select(
        "node",
        "leader",
        is_linked.alias("linked"),
        _prefix_filter_keys(config).alias("prefix"),
        array_size("shingles").alias("size"),
        (array_size("shingles") + array_size("keys")).alias("weight"),
    )


def _assign_follower_groups(
    followers: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    block_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Add each node's match size bound (``reach``), follower group (``camp``) and group statistics.

    ``reach`` is the largest shingle set size a node could match, given how many of its shingles
    occur in other nodes. For templated pages with a lot of unique text, this bound is below their
    own size. They go into a separate group so that they are never compared with each other.
    """
    unique_counts = (
        candidates.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    threshold_pct = config.percent
    max_match_size = expr(
        f"(size - zeroifnull(private)) * {100 + threshold_pct} div {threshold_pct} - size"
    )
    exceeds_bound, is_linked = (
        flag.cast("int") for flag in (max_match_size < col("size"), col("linked"))
    )
    grouped = followers.join(materialize(unique_counts), "node", "left").withColumns(
        {
            "camp": 4 * col("leader") + 2 * exceeds_bound + is_linked,
            "reach": max_match_size,
        }
    )
    num_blocks = ceil(F.sum("weight") / block_shingles).alias("blocks")
    size_bounds = F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    return grouped.join(
        materialize(grouped.groupBy("camp").agg(num_blocks, *size_bounds)), "camp"
    )


def _search_unresolved_lists(
    followers: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    block_shingles: int,
    materialize: Materializer,
) -> DataFrame:
    """Find edges between nodes that share a posting list but are not linked to the same leader.

    A leader's linked and unlinked followers form separate groups, which are split into blocks. A
    node is compared with every block of each group it shares an unresolved list with. Its shingle
    set is therefore shuffled once per block instead of once per list, and is never sent to a group
    ruled out by the size bounds.
    """
    postings = _assign_follower_groups(
        followers, candidates, config, block_shingles, materialize
    ).select(
        "node",
        "linked",
        "size",
        "reach",
        when(col("linked"), col("leader")).otherwise(col("node")).alias("anchor"),
        struct("camp", "blocks", "least_size", "most_reach").alias("own"),
        explode("prefix").alias("list"),
    )
    posting_lists = materialize(
        postings.groupBy("list").agg(
            when(F.min("anchor") < F.max("anchor"), collect_set("own")).alias(
                "open_camps"
            )
        )
    )

    def should_compare(group: Column) -> Column:
        within_bounds = (group.least_size <= col("reach")) & (
            col("size") <= group.most_reach
        )
        return within_bounds & (~col("linked") | (group != col("own")))

    candidate_groups = array_distinct(flatten(collect_set("open_camps")))
    comparisons = (
        postings.join(posting_lists, "list")
        .groupBy("node", "linked", "size", "reach", "anchor", "own")
        .agg(candidate_groups.alias("met"))
        .withColumn("met", F.filter("met", should_compare))
        .filter(size("met") > 0)
        .join(candidates, "node")
        .withColumn("other", explode("met"))
        .withColumn("block", explode(sequence(lit(0), col("other.blocks") - 1)))
    )
    block_index = pmod(xxhash64("node"), col("own.blocks")).alias("block")
    source_block = struct("own.camp", block_index)
    target_block = struct("other.camp", "block")
    tiles = comparisons.select(
        least(source_block, target_block).alias("low"),
        greatest(source_block, target_block).alias("high"),
        (source_block <= target_block).alias("side"),
        *["node", "anchor", "keys", "shingles"],
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return find_spanning_edges(tile, config)

    return tiles.groupBy("low", "high").applyInArrow(
        search_tile, "node bigint, other bigint"
    )
