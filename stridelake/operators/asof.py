"""As-of join: match each row to the version in effect at its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, struct

from stridelake.operators.blocks import (
    BLOCK,
    block_summary_window,
    preceding_rows,
    so_far,
    block_window,
)
from stridelake.operators.timeline import time_block


def asof_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: list[str],
    time_col: str,
    tiebreak_col: str,
    width: int,
) -> DataFrame:
    """Join each row to the latest version of its key at or before its ``time_col``.

    ``time_col`` must be numeric and non-null on both sides. Among versions with equal times, the
    highest ``tiebreak_col`` is used. The added columns are null on rows that precede every version.

    Rows and versions are merged in order within blocks of ``width`` time units, and each block is
    seeded with the latest version from earlier blocks. Each row matches at most one version.
    """
    version_cols = [
        name for name in versions_df.columns if name not in (*keys, time_col)
    ]
    value_cols = [name for name in version_cols if name != tiebreak_col]
    block = time_block(time_col, width).alias(BLOCK)
    probe_df = df.select("*", block)
    changes_df = versions_df.select(
        *keys, block, struct(time_col, tiebreak_col, *value_cols).alias("version")
    )

    carried_forward_df = (
        changes_df.unionByName(
            probe_df.select(*keys, BLOCK).distinct(), allowMissingColumns=True
        )
        .groupBy(*keys, BLOCK)
        .agg(F.max("version").alias("version"))
        .withColumn(
            "version", F.max("version").over(preceding_rows(block_summary_window(keys)))
        )
        .filter(col("version").isNotNull())
    )
    block_versions_df = changes_df.unionByName(carried_forward_df).withColumn(
        time_col, col("version")[time_col]
    )

    is_probe = col("version").isNull()
    merge_window = block_window(keys, time_col, is_probe, col("version")[tiebreak_col])
    return (
        probe_df.unionByName(block_versions_df, allowMissingColumns=True)
        .withColumn(
            "in_force", last("version", ignorenulls=True).over(so_far(merge_window))
        )
        .filter(is_probe)
        .select(
            *df.columns, *[col("in_force")[name].alias(name) for name in version_cols]
        )
    )
