import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from stridelake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack,
)
from stridelake.llm.token_ids import packed_ids, get_tokenizer_path
from tests.llm.corpus import make_documents_df, prose, with_clashing_columns
from tests.support.compare import assert_same_rows, rows_of


def reference_fill_sizes(lengths: list[int], capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(feasible_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for row in rows_of(packed_df):
        sequences[row["sequence_id"]].append((row["offset"], row["length"] or 0))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_decreasing_matches_reference(lengths):
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), 20)
    assert sorted(filter(None, np.bincount(bin_ids, lengths))) == reference_fill_sizes(
        lengths, 20
    )


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="exceeds"):
        best_fit_decreasing(np.array([21]), 20)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splits_token_ids_into_chunks_with_remainder_first(
    odd_documents, odd_rows, name
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    tokenizer.encode_special_tokens = True
    for id_, text in odd_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -41))):
            start = max(end - 41, 0)
            expected.append(
                (id_, chunk_index, start, end - start, packed_ids(ids[start:end]))
            )
    assert_same_rows(
        tokenize_and_split(odd_documents, get_tokenizer_path(name), 41, 2), expected
    )


def test_underfull_sequences_are_merged_across_all_tree_levels(spark):
    chunks_df = spark.range(16, numPartitions=16).withColumn("length", lit(6))
    packed_df = pack(chunks_df, capacity=100, fan_in=2)
    assert (packed_df.count(), validate_and_count_sequences(packed_df, 100)) == (16, 1)

    # Each of the eight partitions fills 105 sequences and has two chunks left over.
    chunks_df = spark.range(8 * 1_682, numPartitions=1).withColumn("length", lit(6))
    packed_df = pack(
        chunks_df, capacity=100, nearly_full=0.95, fan_in=2, items_at_once=1_682
    )
    assert (packed_df.count(), validate_and_count_sequences(packed_df, 100)) == (
        8 * 1_682,
        8 * 105 + 1,
    )


@pytest.mark.parametrize("items_at_once", [40, 200_000])
def test_distributed_packing_is_within_one_percent_of_global_best_fit(
    spark, items_at_once
):
    rng = random.Random(1)
    lengths = [min(int(rng.expovariate(1 / 60)) + 1, 256) for _ in range(3000)]
    chunks_df = spark.createDataFrame(
        enumerate(lengths), "id bigint, length bigint"
    ).repartition(9)
    packed_df = pack(chunks_df, 256, fan_in=4, items_at_once=items_at_once)
    assert_same_rows(packed_df.select("id", "length"), list(enumerate(lengths)))
    assert validate_and_count_sequences(packed_df, 256) <= 1.01 * len(
        reference_fill_sizes(lengths, 256)
    )


def test_pack_handles_duplicate_rows_null_lengths_and_clashing_columns(spark):
    rows = [(1, 4), (1, 4), (None, 2), (2, None), (3, 10)]
    chunks_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, length int")
    )
    packed_df = pack(chunks_df.coalesce(1), 10)
    assert validate_and_count_sequences(packed_df, 10) == 2
    assert_same_rows(
        *[df.drop("sequence_id", "offset") for df in (packed_df, chunks_df)]
    )


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    documents_df = make_documents_df(spark, [prose(seed, seed) for seed in range(40)])
    packed_df = pack(
        tokenize_and_split(
            documents_df, get_tokenizer_path("byte_bpe_50k.json"), 64, 2
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: row for row in rows_of(assemble_sequences(packed_df))
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for chunk in rows_of(packed_df):
        sequence = sequences[chunk["sequence_id"]]
        assert sequence["ids"][4 * chunk["offset"] :].startswith(chunk["ids"])
        assert (chunk["doc_id"], chunk["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )


@pytest.mark.parametrize(("long", "short"), [(600, 400), (768, 256)])
def test_packing_stays_efficient_when_input_is_sorted_by_length(spark, long, short):
    length = when(col("id") < 1000, long).otherwise(short)
    chunks_df = spark.range(2000, numPartitions=2).withColumn("length", length)
    assert (
        validate_and_count_sequences(pack(chunks_df, 1024, items_at_once=300), 1024)
        <= 1010
    )
