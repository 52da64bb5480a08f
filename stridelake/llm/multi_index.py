"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is assigned to the cell given by the centroids of its two halves. A query probes cells,
nearest first, until it has scanned a given fraction of all entries, then reranks those candidates
by exact Euclidean distance. The fraction is calibrated on a sample, against brute-force search, to
reach the target recall.

Entries are stored in blocks of bounded size, with large cells split across several blocks. Queries
are shuffled in bounded batches to the blocks they probe, so neither side is broadcast or held
entirely in memory.

Input tables have a bigint ``vec_id`` and an array ``embedding``. A row is ignored if its id is
null, or if its vector is null, is all zeros, has a non-finite value or does not match the index
dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    exists,
    forall,
    lit,
    row_number,
    size,
    zeroifnull,
)

from stridelake.llm.examples import sample_by_hash
from stridelake.llm.quantizer import Quantizer
from stridelake.llm.shingles import mix64
from stridelake.llm.tasks import broadcast_model, stored
from stridelake.llm.texts import lengths_to_offsets
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import staging_area

register_pickle_by_value(__name__)

_ENTRIES_PER_CELL = 8
_CALIBRATION_QUERIES = 300
_QUERIES_PER_BATCH = 256
_MIN_CANDIDATES_PER_NEIGHBOUR = 20


@dataclass(frozen=True)
class IndexLayout:
    """Storage layout with entries ordered by cell and split into blocks of about ``block_size``."""

    quantizer: Quantizer
    cell_sizes: np.ndarray
    block_size: int

    def blocks_of(self, ids: np.ndarray, cells: np.ndarray) -> np.ndarray:
        offset_in_cell = mix64(ids) % self.cell_sizes[cells].astype(np.uint64)
        return (
            lengths_to_offsets(self.cell_sizes)[cells] + offset_in_cell.astype(np.int64)
        ) // self.block_size

    def visits(
        self, ids: np.ndarray, vectors: np.ndarray, min_candidates: int
    ) -> Iterator[dict]:
        """Yield one record per probed block, with its queries and a bitmap of their probed cells."""
        sizes = self.cell_sizes.tolist()
        offsets = lengths_to_offsets(self.cell_sizes)
        probe_mask = np.zeros((len(ids), len(sizes)), bool)
        for row, vector in zip(probe_mask, vectors):
            remaining = min_candidates
            for cell in self.quantizer.nearest_cells(vector):
                row[cell] = sizes[cell] > 0
                if (remaining := remaining - sizes[cell]) <= 0:
                    break
        cells = np.flatnonzero(probe_mask.any(axis=0))
        block_ranges = zip(
            offsets[cells] // self.block_size,
            (offsets[cells + 1] - 1) // self.block_size,
        )
        for block in sorted(
            {block for low, high in block_ranges for block in range(low, high + 1)}
        ):
            bounds = [block * self.block_size, (block + 1) * self.block_size - 1]
            first_cell, last_cell = np.searchsorted(offsets, bounds, side="right") - 1
            block_mask = probe_mask[:, first_cell : last_cell + 1]
            query_mask = block_mask.any(axis=1)
            yield {
                "block": block,
                "first_cell": int(first_cell),
                "query_ids": ids[query_mask].tobytes(),
                "queries": vectors[query_mask].tobytes(),
                "visited": np.packbits(block_mask[query_mask], axis=1).tobytes(),
            }


@dataclass(frozen=True)
class MultiIndex:
    """A searchable inverted multi-index.

    ``blocks`` is a materialized table with one row per block. ``share`` is the calibrated fraction
    of entries to scan per query.
    """

    blocks: DataFrame
    layout: IndexLayout
    dimension: int
    neighbours: int
    share: float

    def search(self, queries: DataFrame, share: float | None = None) -> DataFrame:
        """Return the nearest neighbours found as query_id, rank (1-based), vec_id and distance.

        Ties are broken by smallest id, and the entry with the query's own id is excluded. A probed
        cell is always reranked in full. With ``share=1`` the search is exact.
        """
        neighbours = self.neighbours
        dimension = self.dimension
        scan_count = math.ceil(
            (self.share if share is None else share) * self.layout.cell_sizes.sum()
        )
        min_candidates = max(scan_count, _MIN_CANDIDATES_PER_NEIGHBOUR * neighbours)
        layout_bc = broadcast_model(queries.sparkSession, self.layout)

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERIES_PER_BATCH):
                    chunk = batch.slice(start, _QUERIES_PER_BATCH)
                    ids = chunk["vec_id"].to_numpy()
                    vectors = _to_matrix(chunk["embedding"], dimension)
                    for probe in layout_bc.value.visits(ids, vectors, min_candidates):
                        yield pa.RecordBatch.from_pylist([probe])

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield _rerank_block(batch.slice(row, 1).to_pylist()[0], neighbours)

        probe_schema = "block bigint, first_cell bigint, query_ids binary, queries binary, visited binary"
        probes = _deduplicate_vectors(
            _filter_valid_vectors(queries), dimension
        ).mapInArrow(generate_probes, probe_schema)
        candidates = probes.join(self.blocks.hint("merge"), "block").mapInArrow(
            rerank, "query_id bigint, vec_id bigint, distance double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        return ranked.filter(col("rank") <= neighbours)

    def recall(self, queries: DataFrame) -> float:
        """Return the recall of ``search`` against exact search, or 1 if there are no neighbours."""
        retrieved = self.search(queries).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        joined = self.search(queries, share=1).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def build_multi_index(
    vectors: DataFrame,
    neighbours: int = 10,
    target_recall: float = 0.97,
    sample_size: int = 20_000,
    max_centroids: int = 256,
    block_size: int = 4_096,
) -> MultiIndex:
    """Index all vectors of the most common dimension for k-NN search, with k = ``neighbours``.

    The codebooks and scan fraction are fitted on at most ``sample_size`` vectors. Each half gets
    enough centroids for a few entries per cell, up to ``max_centroids``. Vectors of any other
    dimension cannot be compared with the rest, so they are skipped and counted in a warning.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = dict(
        sorted(valid_vectors.groupBy(size("embedding")).count().collect())
    )
    dimension = max(dimension_counts, key=dimension_counts.get, default=1)
    if n_skipped := sum(dimension_counts.values()) - dimension_counts.get(dimension, 0):
        warnings.warn(
            f"{n_skipped} vectors not of length {dimension} take no part", stacklevel=2
        )
    with staging_area(spark) as stage:
        entries = stage(_deduplicate_vectors(valid_vectors, dimension))
        sample_table = sample_by_hash(
            entries, "vec_id", sample_size, total := entries.count()
        ).toArrow()
        # Duplicate vectors would bias the centroids and inflate the recall estimate.
        sample = np.unique(
            _to_matrix(sample_table["embedding"].combine_chunks(), dimension), axis=0
        )
        n_centroids = min(math.isqrt(total // _ENTRIES_PER_CELL) + 1, max_centroids)
        quantizer = Quantizer.fit(
            sample if len(sample) else np.zeros((1, dimension)), n_centroids
        )

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantizer.cells_of(_to_matrix(embeddings, dimension)))

        with_cells = stage(
            entries.withColumn("cell", arrow_udf(assign_cells, "bigint")("embedding"))
        )
        cells, counts = with_cells.groupBy("cell").count().toArrow().columns
        cell_sizes = np.zeros(quantizer.side**2, np.int64)
        cell_sizes[cells.to_numpy()] = counts.to_numpy()
        layout = IndexLayout(quantizer, cell_sizes, block_size)
        blocks = stored(_build_blocks(with_cells, layout, dimension), "index")
    scan_fraction = _calibrate_scan_fraction(sample, layout, neighbours, target_recall)
    return MultiIndex(blocks, layout, dimension, neighbours, scan_fraction)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = exists("embedding", lambda value: value != 0)
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_non_zero)


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    matching_vectors = vectors.filter(size("embedding") == dimension)
    return matching_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimension)


def _build_blocks(
    with_cells: DataFrame, layout: IndexLayout, dimension: int
) -> DataFrame:
    def assign_blocks(ids: pa.Array, cells: pa.Array) -> pa.Array:
        return pa.array(layout.blocks_of(ids.to_numpy(), cells.to_numpy()))

    def serialize_block(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("vec_id")
        row = {
            "block": entries["block"][0].as_py(),
            "ids": entries["vec_id"].to_numpy().tobytes(),
            "cells": entries["cell"].to_numpy().tobytes(),
            "vectors": _to_matrix(
                entries["embedding"].combine_chunks(), dimension
            ).tobytes(),
        }
        return pa.Table.from_pylist([row])

    with_blocks = with_cells.withColumn(
        "block", arrow_udf(assign_blocks, "bigint")("vec_id", "cell")
    )
    schema = "block bigint, ids binary, cells binary, vectors binary"
    return with_blocks.groupBy("block").applyInArrow(serialize_block, schema)


def shortlist_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    candidate_mask: np.ndarray,
    neighbours: int,
) -> Iterator[np.ndarray]:
    """For each query, yield the rows in ``candidate_mask`` that could be nearest, including ties.

    One matrix product estimates all squared distances. This suffers catastrophic cancellation for
    vectors far from the origin, so a row is pruned only if it misses the cutoff by more than the
    rounding error bound.
    """
    dot_products = queries @ vectors.T
    sq_norms = np.square(vectors).sum(axis=1)
    rel_tolerance = 8 * (vectors.shape[1] + 4) * np.finfo(float).eps
    for query_dots, query_sq_norm, is_candidate in zip(
        dot_products, np.square(queries).sum(axis=1), candidate_mask
    ):
        rows = np.flatnonzero(is_candidate)
        if len(rows) > neighbours:
            sq_norm_sums = sq_norms[rows] + query_sq_norm
            estimate = sq_norm_sums - 2 * query_dots[rows]
            error_bound = rel_tolerance * sq_norm_sums + np.finfo(float).tiny
            cutoff = np.partition(estimate + error_bound, neighbours - 1)[
                neighbours - 1
            ]
            # Negate the comparison so that an overflowed estimate (NaN) does not prune any rows.
            rows = rows[~(estimate - error_bound > cutoff)]
        yield rows


def _rerank_block(block_probe: dict, neighbours: int) -> pa.RecordBatch:
    """Rerank each query's candidates in a block by exact distance. The block is sorted by id."""
    ids, query_ids = (
        np.frombuffer(block_probe[name], np.int64) for name in ("ids", "query_ids")
    )
    cells = np.frombuffer(block_probe["cells"], np.int64) - block_probe["first_cell"]
    vectors = np.frombuffer(block_probe["vectors"]).reshape(len(ids), -1)
    queries = np.frombuffer(block_probe["queries"]).reshape(len(query_ids), -1)
    probe_bitmap = np.frombuffer(block_probe["visited"], np.uint8).reshape(
        len(query_ids), -1
    )
    candidate_mask = np.unpackbits(probe_bitmap, axis=1).view(bool).take(cells, axis=1)
    shortlists = shortlist_candidates(
        queries, vectors, candidate_mask & (ids != query_ids[:, None]), neighbours
    )
    results = []
    for query_id, query, rows in zip(query_ids, queries, shortlists):
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:neighbours]
        results.append(
            (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
        )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.record_batch(columns, ["query_id", "vec_id", "distance"])


def _calibrate_scan_fraction(
    sample: np.ndarray, layout: IndexLayout, neighbours: int, target_recall: float
) -> float:
    """Estimate the fraction of entries that a query must scan to reach ``target_recall``.

    Neighbours are farther apart in the sample than in the full table, so this tends to overestimate.
    """
    if len(sample) <= neighbours + 1:
        return 1.0
    cells = layout.quantizer.cells_of(sample)
    sq_norms = np.square(sample).sum(axis=1)
    scan_counts = []
    for query_index in np.random.default_rng(0).permutation(len(sample))[
        :_CALIBRATION_QUERIES
    ]:
        distances = sq_norms - 2 * (sample @ sample[query_index])
        distances[query_index] = np.inf
        cell_distances = layout.quantizer.cell_distances(sample[query_index])
        for cell in cells[np.argpartition(distances, neighbours)[:neighbours]]:
            scan_counts.append(
                layout.cell_sizes[cell_distances < cell_distances[cell]].sum() + 1
            )
    return float(
        np.quantile(scan_counts, target_recall, method="higher")
        / layout.cell_sizes.sum()
    )
