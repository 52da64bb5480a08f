"""Best-fit packing of documents into training sequences, splitting only oversized documents.

Piece lengths are distributed round-robin, so each partition gets the same length distribution
regardless of input order. Each partition is packed with best-fit decreasing, and its nearly full
sequences are finalized. Underfull sequences are merged up a tree of partitions: each level repacks
them as indivisible items with those from sibling partitions. The pieces' remaining columns are
joined to the placements only at the end.
"""

import codecs
import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    zeroifnull,
)
from tokenizers import Tokenizer

from stridelake.llm.tasks import WordCache, broadcast_model, map_slices, stored
from stridelake.llm.texts import (
    Texts,
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    expand_ranges,
)
from stridelake.llm.token_ids import ID_TYPE, encode_by_words, packed_ids
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_PIECES_PER_TASK = 5_000
# Each partition can add one extra sequence, so require this many to bound the relative overhead.
_MIN_SEQUENCES_PER_PARTITION = 100
# open_fill is the length of a sequence to repack at the next level, or null once it is finalized.
_PLACEMENT_SCHEMA = "sequence_id bigint, offset bigint, open_fill bigint"

# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into pieces.

    Returns doc_id, piece, start, length and ids; other input columns are dropped. If a document
    exceeds ``capacity``, its first piece holds the remainder and the rest are full. A null or empty
    text yields one piece containing only the EOS token. Rows are split independently, even if they
    share an id. ``tokenizer_path`` must point to a ``tokenizers`` file. Special token strings in
    the input are encoded as ordinary text.
    """
    broadcast_tokenizer = broadcast_model(
        documents.sparkSession, _FileTokenizer(tokenizer_path)
    )

    def split_batch(texts: Texts, batch: pa.RecordBatch) -> dict:
        offsets, data = unpack_binary_array(broadcast_tokenizer.value.encode(texts))
        offsets //= ID_TYPE.itemsize
        token_ids = np.insert(data.view(ID_TYPE), offsets[1:], eos_token_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = expand_ranges(0 * piece_counts, piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(
                lengths_to_offsets(lengths) * ID_TYPE.itemsize, token_ids
            ).cast(pa.binary()),
        }

    rows = documents.select(col("doc_id").cast("bigint"), "text")
    return map_slices(
        rows,
        split_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    nearly_full: float = 0.99,
    fan_in: int = 16,
    items_at_once: int = 200_000,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Every row, including duplicates, is placed exactly once and keeps its other columns. ``length``
    must not exceed ``capacity``, and null is treated as zero. Equal lengths are placed in input
    order. Each task packs about ``items_at_once`` items. To maintain this limit at higher tree
    levels, a node passes only its least-filled sequences to its parent and finalizes the rest. This
    costs at most one extra sequence per partition: a merge requires a half-empty sequence, and best
    fit leaves at most one of those.
    """
    if not 2 <= fan_in <= items_at_once:
        raise ValueError("fan_in must lie between 2 and items_at_once")

    def pack_items(lengths: np.ndarray, item_ids: np.ndarray) -> dict:
        """Pack items into sequences, identifying each sequence by its first item's id."""
        bin_ids, offsets = best_fit_decreasing(lengths, capacity)
        bin_lengths = np.bincount(bin_ids, lengths, len(lengths)).astype(np.int64)
        underfull = np.flatnonzero(
            (bin_lengths > 0) & (bin_lengths < nearly_full * capacity)
        )
        open_bins = underfull[
            np.argsort(bin_lengths[underfull], kind="stable")[: items_at_once // fan_in]
        ]
        open_fill = pa.array(bin_lengths[bin_ids], mask=~np.isin(bin_ids, open_bins))
        return {
            "sequence_id": item_ids[bin_ids],
            "offset": offsets,
            "open_fill": open_fill,
        }

    length = zeroifnull("length").cast("bigint").alias("length")
    item_id = monotonically_increasing_id().alias("sequence_id")
    rows = stored(pieces.select(struct("*").alias("row"), length, item_id), "pieces")
    short_pieces = rows.filter(col("length") != capacity)
    num_partitions = _choose_num_partitions(short_pieces, capacity, items_at_once)
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    sorted_items = short_pieces.select("length", "sequence_id").sortWithinPartitions(
        "length", "sequence_id"
    )
    leaf_items = sorted_items.select(pmod(round_robin_index, num_partitions), "*").toDF(
        "node", "open_fill", "sequence_id"
    )
    placements = short_pieces.join(
        _pack_hierarchically(leaf_items, num_partitions, pack_items, fan_in).hint(
            "merge"
        ),
        "sequence_id",
    )
    packed_pieces = placements.select("row", "target", "shift")
    full_pieces = rows.filter(col("length") == capacity).select("row", "sequence_id")
    full_pieces = full_pieces.withColumn("offset", lit(0))
    passthrough_names = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    passthrough_cols = [col("row")[name].alias(name) for name in passthrough_names]
    return full_pieces.union(packed_pieces).select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    if ((lengths < 0) | (lengths > capacity)).any():
        raise ValueError(f"a length is negative or exceeds the capacity of {capacity}")
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    # Bit r of free_space_mask is set while some bin has a remaining capacity of exactly r.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _choose_num_partitions(pieces: DataFrame, capacity: int, items_at_once: int) -> int:
    num_pieces, total_length = pieces.agg(
        count("*"), F.sum(greatest("length", lit(1)))
    ).first()
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(
        -(-num_pieces // items_at_once),
        min(parallelism, num_pieces // _MIN_PIECES_PER_TASK),
    )
    return max(
        min(
            target_partitions,
            (total_length or 0) // capacity // _MIN_SEQUENCES_PER_PARTITION,
        ),
        1,
    )


def _pack_hierarchically(
    items: DataFrame, num_nodes: int, pack_items: Callable, fan_in: int
) -> DataFrame:
    """Recursively map each sequence_id to its final sequence (``target``) and offset (``shift``)."""

    def pack_node(table: pa.Table) -> pa.Table:
        table = table.sort_by("sequence_id")
        placement_cols = pack_items(
            table["open_fill"].to_numpy(), table["sequence_id"].to_numpy()
        )
        return pa.table(
            {"item": table["sequence_id"], "node": table["node"]} | placement_cols
        )

    schema = f"item bigint, node bigint, {_PLACEMENT_SCHEMA}"
    placements = stored(items.groupBy("node").applyInArrow(pack_node, schema), "places")
    target = col("sequence_id")
    shift = col("offset")
    if num_nodes > 1:
        parent = expr(f"node div {fan_in}").alias("node")
        open_sequences = (
            placements.select(parent, "sequence_id", "open_fill").dropna().distinct()
        )
        parent_placements = _pack_hierarchically(
            open_sequences, -(-num_nodes // fan_in), pack_items, fan_in
        )
        placements = placements.join(
            parent_placements.hint("merge"), "sequence_id", "left"
        )
        target = coalesce("target", target)
        shift = shift + zeroifnull("shift")
    return placements.select("item", target, shift).toDF(
        "sequence_id", "target", "shift"
    )


class _FileTokenizer:
    """Tokenizer loaded once per worker from a ``tokenizers`` file.

    Byte-level tokenizers use a word cache so that each word is encoded only once.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._by_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
            and all(token["special"] for token in config.get("added_tokens", []))
        )
        self._words = WordCache()

    def encode(self, texts: Texts) -> pa.Array:
        if self._by_words:
            return encode_by_words(texts, self._words, self._word_ids)
        decoded_texts = (
            text.decode("utf-8", "replace") for text in texts.array.to_pylist()
        )
        return pa.array(
            [packed_ids(self._ids(text)) for text in decoded_texts], pa.binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: list[bytes]) -> Iterator[list[int]]:
        """Yield each word's token ids. Alphabetic words need no splitting, so skip pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if (text := word.decode("utf-8", "replace")).removeprefix(" ").isalpha():
                byte_level_text, _ = codecs.charmap_decode(
                    word, "strict", _BYTE_ALPHABET
                )
                yield [token.id for token in tokenize(byte_level_text)]
            else:
                yield self._ids(text)
