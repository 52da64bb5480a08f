"""Merkle manifest of a corpus: a root hash that commits to every document, with inclusion proofs.

Each source has a tree whose leaves are its documents, sorted by id. That tree's root is the
source's *subroot*, and the subroots, sorted by source, are the leaves of the root tree. Trees are
stored as append-only logs (see ``postorder``), which tasks write in aligned segments of bounded
size. Texts are hashed map-side, so only digests are shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    sha2,
    struct,
    substr,
    when,
)

from stridelake.llm.postorder import (
    PROOF_SCHEMA,
    SEGMENT_SCHEMA,
    TreeShape,
    build_segment,
    extract_proofs,
)
from stridelake.llm.ranking import rank_within_groups
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import (
    create_file_atomically,
    read_bytes,
    staging_area,
    materialize_parquet,
)

register_pickle_by_value(__name__)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEAF_SCHEMA = "tree string, position bigint, size bigint, digest string, doc_id bigint"
_SUBROOT_SCHEMA = (
    "tree string, position bigint, size bigint, digest string, source_tree string"
)
_SOURCE_LOG, _ROOT_LOG = "source_log", "root_log"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of the concatenated, length-prefixed fields.

    Each field is encoded as ``<UTF-8 byte length>:<value>``, or as ``-`` if null.
    """
    values = [col(name).cast("string") for name in fields]
    encoded = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in encoded]), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its inclusion proof, without reading the manifest."""
    return aggregate(
        proof, leaf, lambda acc, step: sha2(concat(step.left, acc, step.right), 256)
    )


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. ``root`` is None for an empty corpus."""

    spark: SparkSession
    folder: str
    root: str | None
    fields: Sequence[str]
    shape: TreeShape
    tiers: dict[str, int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        metadata = json.loads(read_bytes(spark, f"{folder}/manifest.json"))
        return cls(
            spark, str(folder), **metadata | {"shape": TreeShape(**metadata["shape"])}
        )

    def subroots(self) -> DataFrame:
        """Return (source, subroot) rows, for finding which sources differ between two manifests."""
        subroot = col("digest").alias("subroot")
        return self._read("subroots", _SUBROOT_SCHEMA).select(
            _source_from_tree("source_tree"), subroot
        )

    def log(self) -> DataFrame:
        """Return every source tree node as source, place (0-based log offset), level and digest."""
        tiers = []
        for tier in range(self.tiers[_SOURCE_LOG]):
            digests = regexp_extract_all(lower(F.hex("digests")), lit("(.{64})"))
            nodes = inline(arrays_zip("places", "levels", digests))
            rows = self._segments(_SOURCE_LOG, tier).select(
                _source_from_tree("tree"), nodes
            )
            rows = rows.toDF("source", "place", "level", "digest")
            # Skip a higher tier's inputs, which duplicate the top nodes of the tier below.
            min_level = tier * self.shape.builder_levels + (tier > 0)
            tiers.append(rows.filter(col("level") >= min_level))
        return reduce(DataFrame.union, tiers)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify any set of documents against the root, returning one row per distinct document.

        Each row has doc_id, the manifest's ``leaf``, ``subroot`` and ``proof``, the ``folded_root``
        recomputed from the document's current content, and ``verified``, which is true if that
        equals the root. If several leaves share an id, an unchanged document uses its matching leaf
        and a changed one uses the first. Ids not in the manifest get nulls and fail verification.
        """
        leaves = self._read("leaves", _LEAF_SCHEMA)
        entry = struct("tree", "position", "digest")
        doc_id = col("doc_id").cast("bigint")
        join_key = struct(doc_id.alias("doc_id")).alias("id")
        leaf_by_digest = leaves.groupBy(col("digest").alias("claim")).agg(
            F.min(entry).alias("own")
        )
        first_leaf_by_id = leaves.groupBy(join_key).agg(F.min(entry).alias("first"))
        requests = (
            documents.select(join_key, leaf_digest(self.fields).alias("claim"))
            .dropDuplicates(["claim"])
            .join(leaf_by_digest.hint("merge"), "claim", "left")
            .join(first_leaf_by_id.hint("merge"), "id", "left")
            .select("id.doc_id", "claim", coalesce("own", "first").alias("entry"))
            .select("doc_id", "claim", "entry.*")
        )
        # Unmatched documents have no segment. Salt their position so they don't skew one task.
        requests = requests.withColumn(
            "position", coalesce("position", F.hash("claim"))
        )
        with_proofs = self._proven(_SOURCE_LOG, requests, self._above_sources())
        root = root_from_proof(col("claim"), col("proof")).alias("folded_root")
        result = with_proofs.select(
            "doc_id", col("digest").alias("leaf"), "subroot", "proof", root
        )
        matches_root = col("folded_root") == lit(self.root)
        return result.withColumn("verified", matches_root.eqNullSafe(True))

    def differences(self, documents: DataFrame) -> DataFrame:
        """Diff a full corpus against the manifest, returning (doc_id, change) per differing id.

        ``change`` is ``missing``, ``added`` or ``changed``. Unlike inclusion proofs, this detects
        deleted documents and changes in duplicate counts. Null ids are treated as a single id.
        """
        expected = self._read("leaves", _LEAF_SCHEMA).select(
            "doc_id", "digest", lit(True).alias("old")
        )
        actual = documents.select(
            col("doc_id").cast("bigint"), leaf_digest(self.fields), lit(False)
        )
        row_counts = count_if("old").alias("before"), count_if(~col("old")).alias(
            "after"
        )
        change = (
            when(F.sum("after") == 0, "missing")
            .when(F.sum("before") == 0, "added")
            .when(bool_or(col("before") != col("after")), "changed")
        )
        versions = expected.union(actual).groupBy("doc_id", "digest").agg(*row_counts)
        return (
            versions.groupBy("doc_id")
            .agg(change.alias("change"))
            .dropna(subset="change")
        )

    def updated(
        self, folder: str, documents: DataFrame, removed: DataFrame | None = None
    ) -> "Manifest":
        """Write the manifest for the next corpus release without rereading unchanged texts.

        ``documents`` are upserted by id, and the doc_ids in ``removed`` are deleted unless also
        upserted. Null ids are treated as a single id, and deleting an unknown id is a no-op. The
        result equals ``build_manifest`` on the full release. This manifest remains valid.
        """
        join_key = struct(col("doc_id").cast("bigint").alias("doc_id")).alias("id")
        with staging_area(self.spark) as stage:
            upserts = stage(_build_leaves(documents, self.fields))
            stale_ids = upserts.select(join_key)
            if removed is not None:
                stale_ids = stale_ids.union(removed.select(join_key))
            existing = self._read("leaves", _LEAF_SCHEMA).select(
                *upserts.columns, join_key
            )
            retained = existing.join(stale_ids.distinct(), "id", "left_anti").drop("id")
            return _build_from_leaves(
                retained.unionByName(upserts), folder, self.fields, self.shape
            )

    def _above_sources(self) -> DataFrame:
        """Return each source tree with its ``subroot`` and the subroot's inclusion ``proof``."""
        with_proofs = self._proven(
            _ROOT_LOG, self._read("subroots", _SUBROOT_SCHEMA), above=None
        )
        return with_proofs.select("source_tree", "digest", "proof").toDF(
            "tree", "subroot", "proof"
        )

    def _proven(
        self, log: str, requests: DataFrame, above: DataFrame | None, tier: int = 0
    ) -> DataFrame:
        """Add ``subroot`` and ``proof`` to rows that identify a tier's inputs by tree and position.

        Proofs are built top-down, segment by segment, starting from each tree's own proof in
        ``above``, so leaf proofs are never shuffled.
        """
        shape = self.shape
        segments = self._segments(log, tier).filter("is_last")
        if above is None:
            segments = segments.selectExpr(
                "*", "top subroot", f"CAST(array() AS {PROOF_SCHEMA}) proof"
            )
        else:
            segments = segments.join(above.hint("merge"), "tree")
        if tier + 1 < self.tiers[log]:
            inner_segments, top_nodes = (
                self._segments(log, tier).filter(~col("is_last")) for _ in range(2)
            )
            top_nodes = top_nodes.select("tree", col("block").alias("position"))
            top_nodes = self._proven(log, top_nodes, above, tier + 1).withColumnRenamed(
                "position", "block"
            )
            segments = segments.unionByName(
                inner_segments.join(top_nodes.hint("merge"), ["tree", "block"])
            )

        def attach_proofs(rows: pa.Table, segment: pa.Table) -> pa.Table:
            subroot = pa.nulls(len(rows), pa.string())
            proof = pa.nulls(len(rows), segment["proof"].type)
            if len(segment):
                subroot = pa.repeat(segment["subroot"][0], len(rows))
                proof = extract_proofs(
                    segment, rows["position"].to_numpy(), tier, shape
                )
            rows = rows.drop_columns("block").append_column("subroot", subroot)
            return rows.append_column("proof", proof)

        with_blocks = requests.withColumn(
            "block", expr(f"position div {shape.block_size}")
        )
        schema = f"{requests.schema.toNullable().toDDL()}, subroot string, proof {PROOF_SCHEMA}"
        by_block = with_blocks.groupBy("tree", "block").cogroup(
            segments.groupBy("tree", "block")
        )
        return by_block.applyInArrow(attach_proofs, schema)

    def _segments(self, log: str, tier: int) -> DataFrame:
        return self._read(f"{log}/{tier}", SEGMENT_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def build_manifest(
    documents: DataFrame,
    folder: str,
    fields: Sequence[str] = FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Write the manifest of documents with ``doc_id``, ``source`` and ``fields`` to a new folder.

    Other columns are ignored, and null and empty fields hash differently. Null sources and ids sort
    first, sources sort bytewise, and ties on id are broken by leaf digest. Duplicate rows each get
    a leaf. ``manifest.json`` is written last, so its presence marks the folder as complete.
    """
    return _build_from_leaves(_build_leaves(documents, fields), folder, fields, shape)


def _build_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    return documents.select(
        coalesce(concat(lit("="), "source"), lit("")).alias("tree"),
        col("doc_id").cast("bigint"),
        leaf_digest(fields).alias("digest"),
    )


def _build_from_leaves(
    leaves: DataFrame, folder: str, fields: Sequence[str], shape: TreeShape
) -> Manifest:
    spark = leaves.sparkSession
    leaves = leaves.withColumn("copy", monotonically_increasing_id())
    with staging_area(spark) as stage:
        leaves = rank_within_groups(
            stage(leaves), "tree", ["doc_id", "digest", "copy"], stage
        ).drop("copy")
        leaves = materialize_parquet(leaves, f"{folder}/leaves")
        source_roots, source_tiers = _write_log(
            leaves, f"{folder}/{_SOURCE_LOG}", shape
        )
        subroots = source_roots.withColumnRenamed("tree", "source_tree").withColumn(
            "tree", lit("")
        )
        subroots = rank_within_groups(subroots, "tree", ["source_tree"], stage)
        subroots = materialize_parquet(subroots, f"{folder}/subroots")
    root_df, root_tiers = _write_log(subroots, f"{folder}/{_ROOT_LOG}", shape)
    metadata = {
        "root": next((row.digest for row in root_df.collect()), None),
        "fields": list(fields),
        "shape": asdict(shape),
        "tiers": {_SOURCE_LOG: source_tiers, _ROOT_LOG: root_tiers},
    }
    create_file_atomically(
        spark, f"{folder}/manifest.json", json.dumps(metadata).encode()
    )
    return Manifest.open(spark, folder)


def _write_log(
    inputs: DataFrame, folder: str, shape: TreeShape
) -> tuple[DataFrame, int]:
    """Write all trees tier by tier, returning their roots as (tree, digest) and the tier count."""
    n_tiers = shape.tiers(inputs.agg(F.max("size")).first()[0] or 0)
    roots = []
    for tier in range(n_tiers):
        segments = materialize_parquet(
            _build_tier(inputs, tier, shape), f"{folder}/{tier}"
        )
        top_nodes = segments.withColumnsRenamed({"block": "position", "top": "digest"})
        inputs = top_nodes.filter(~col("is_last"))
        roots.append(top_nodes.filter("is_last").select("tree", "digest"))
    return reduce(DataFrame.union, roots), n_tiers


def _build_tier(inputs: DataFrame, tier: int, shape: TreeShape) -> DataFrame:
    def build_block_segment(block: pa.Table) -> pa.Table:
        return build_segment(block, tier, shape)

    block = expr(f"position div {shape.block_size}").alias("block")
    blocks = inputs.select("tree", block, "size", "position", "digest").groupBy(
        "tree", "block"
    )
    return blocks.applyInArrow(build_block_segment, SEGMENT_SCHEMA)


def _source_from_tree(tree_col: str) -> Column:
    return substr(nullif(col(tree_col), lit("")), lit(2)).alias("source")
