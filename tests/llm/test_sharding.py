import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stridelake.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpus import make_documents_df, prose
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples


def reference_minimax(sizes: list[int], num_shards: int) -> int:
    """Return the smallest possible maximum shard size by dynamic programming over split points."""
    best = prefix_sums = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        indices = range(len(prefix_sums))
        best = [
            min(max(best[i], prefix_sums[n] - prefix_sums[i]) for i in range(n + 1))
            for n in indices
        ]
    return best[-1]


def group_by_shard(assigned_df) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in rows_of(assigned_df):
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(len(shards)))
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return shards


@pytest.mark.parametrize(
    ("seed", "reach", "shards"), [(1, 2**63, 8), (2, 150, 5), (3, 2**21, 13)]
)
def test_capacity_is_optimal_and_shards_are_ordered_by_key(spark, seed, reach, shards):
    rng = random.Random(seed)
    sampled_keys = {
        rng.randrange(-reach, reach) >> rng.randrange(9) for _ in range(300)
    }
    keys = sorted(sampled_keys)
    sizes = [int(rng.paretovariate(1.2) * 10) for _ in keys]
    groups_df = spark.createDataFrame(zip(keys, sizes), "key bigint, size bigint")
    plan = plan_shards(groups_df, shards)
    assert plan.capacity == reference_minimax(sizes, shards)
    shard_stats = (
        groups_df.groupBy(plan.shard_of(col("key")))
        .agg(F.sum("size"), F.min("key"))
        .collect()
    )
    assert max(row[1] for row in shard_stats) == plan.capacity
    assert [row[2] for row in sorted(shard_stats)] == [keys[0], *plan.first_keys]


def test_skewed_input_leaves_no_shard_empty(spark):
    texts = [prose(seed if seed % 3 else 0, 20) for seed in range(600)]
    shards = group_by_shard(assign_shards(make_documents_df(spark, texts), 8))
    assert len(shards) == 8
    assert sorted(map(len, shards.values()))[-1] == 200


def test_edge_case_rows_are_assigned_slots_and_duplicates_are_colocated(odd_documents):
    assigned_df = assign_shards(odd_documents, 4)
    shards = group_by_shard(assigned_df)
    texts = [{row["text"] or "" for row in rows} for rows in shards.values()]
    assert sum(map(len, texts)) == len(set().union(*texts))
    passthrough_columns = [
        f"`{name}`" for name in odd_documents.drop("shard", "slot").columns
    ]
    assert_same_rows(
        assigned_df.select(passthrough_columns),
        odd_documents.select(passthrough_columns),
    )


def test_handles_few_groups_and_empty_input_and_rejects_zero_shards(
    spark, no_documents
):
    assert (
        len(group_by_shard(assign_shards(make_documents_df(spark, ["a", "a", "b"]), 8)))
        == 2
    )
    assert assign_shards(no_documents, 8).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(no_documents, 0)


def test_written_shard_assignments_are_independent_of_partitioning(
    spark, configure, tmp_path
):
    documents_df = make_documents_df(
        spark, [prose(seed, 10 + seed % 30) for seed in range(200)]
    )
    write_shards(assign_shards(documents_df, 3), str(tmp_path / "shards"))
    configure({"spark.sql.shuffle.partitions": "3"})
    reassigned_df = assign_shards(documents_df.repartition(5), 3)
    columns = ("doc_id", "text", "shard", "slot")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df, *columns) == collect_sorted_tuples(
        reassigned_df, *columns
    )
