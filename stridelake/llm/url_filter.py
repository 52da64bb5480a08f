"""Allow or block pages using URL host and path rules, without joining pages to rules.

A rule's key is its host followed by its path, such as ``example.net/en/``. It matches URLs on that
host or its subdomains whose path starts with the rule's path. Each URL therefore has only a few
candidate keys, derived from the URL itself. The candidate keys of all pages form the universe of a
Bloom filter cascade (Larisch et al., 2017), which tests membership exactly in a few bytes per rule.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
)

from stridelake.llm.bloom import MAX_BYTES, BloomCascade, build_cascade
from stridelake.llm.tasks import broadcast_model, struct_array
from stridelake.session import register_pickle_by_value
from stridelake.sources.folders import checkpoint

register_pickle_by_value(__name__)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    first_error_rate: float = 1e-4,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, evaluating each ``url`` independently.

    ``rules`` has host, path and verdict (allow or block). A rule's path must start with ``/``, or
    be empty or null to match any path. Invalid rules are ignored, and conflicting verdicts resolve
    to block. The longest matching rule applies, with ties broken by the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``,
    has an empty host and path.

    The cascades are exact only for these pages, so ``pages`` must be deterministic across reads.
    A join is used as a fallback only if a cascade would exceed ``max_filter_bytes``, at roughly
    50 million rules.
    """
    rules = checkpoint(_prepare_rules(rules))
    keys = _candidate_keys(rules)
    parsed_df = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    universe = parsed_df.select(explode(keys).alias("key"))
    rule_cascade = build_cascade(rules, universe, first_error_rate, max_filter_bytes)
    block_rules = rules.filter(col("verdict") == BLOCK)
    block_cascade = rule_cascade and build_cascade(
        block_rules, rules, first_error_rate, max_filter_bytes
    )
    if block_cascade:
        with_rule_df = parsed_df.withColumn(
            "rule", _build_first_match_udf(pages, rule_cascade, block_cascade)(keys)
        )
    else:
        with_rule_df = _join_first_match(parsed_df, keys, rules)
    verdict = coalesce(col("rule")["verdict"], lit(default))
    return with_rule_df.withColumns({"verdict": verdict, "rule": col("rule")["key"]})


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike("^[^/]+$")
        & path.rlike(r"^(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    grouped_rules = rules.filter(is_valid).groupBy(
        host.alias("host"), path.alias("path")
    )
    deduplicated_rules = grouped_rules.agg(F.max("verdict").alias("verdict"))
    return deduplicated_rules.withColumn("key", concat("host", "path"))


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a page's keys in priority order, one per rule shape (host label count, path length)."""
    row_shape = struct(
        size(split("host", r"\.")).alias("labels"), length("path").alias("length")
    )
    shapes_json = rules.agg(to_json(collect_set(row_shape))).first()[0]
    shapes = from_json(lit(shapes_json), "array<struct<labels: int, length: int>>")

    def build_ranked_key(shape: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -shape.labels)
        key = concat(suffix, left("path", shape.length))
        return struct(length(key).alias("length"), shape.labels, key.alias("key"))

    eligible_shapes = F.filter(
        shapes,
        lambda s: (s.labels <= row_shape.labels) & (s.length <= row_shape.length),
    )
    return sort_array(transform(eligible_shapes, build_ranked_key), asc=False)["key"]


def _build_first_match_udf(
    pages: DataFrame, rule_cascade: BloomCascade, block_cascade: BloomCascade
) -> Callable[[Column], Column]:
    broadcast_cascades = broadcast_model(
        pages.sparkSession, (rule_cascade, block_cascade)
    )

    def find_first_match(candidates: pa.Array) -> pa.Array:
        is_rule_key, is_blocked = (
            cascade.contains for cascade in broadcast_cascades.value
        )
        keys = pc.list_flatten(candidates)
        row_indices = pc.list_parent_indices(candidates).to_numpy()
        hits = np.flatnonzero(is_rule_key(keys))
        matched_rows, first_hits = np.unique(row_indices[hits], return_index=True)
        best_keys = keys.take(hits[first_hits])
        verdicts = pc.if_else(pa.array(is_blocked(best_keys)), BLOCK, ALLOW)
        match_idx = pc.index_in(
            pa.array(np.arange(len(candidates))), pa.array(matched_rows)
        )
        return struct_array(
            {"key": best_keys.take(match_idx), "verdict": verdicts.take(match_idx)}
        )

    return arrow_udf(find_first_match, "key string, verdict string")


def _join_first_match(
    parsed_df: DataFrame, keys: Column, rules: DataFrame
) -> DataFrame:
    host_paths = parsed_df.select("host", "path").distinct()
    candidates = host_paths.select(
        "host", "path", posexplode(keys).alias("rank", "key")
    )
    grouped_matches = candidates.join(rules.select("key", "verdict"), "key").groupBy(
        "host", "path"
    )
    best_matches = grouped_matches.agg(
        min_by(struct("key", "verdict"), "rank").alias("rule")
    )
    return parsed_df.drop("rule").join(
        checkpoint(best_matches), ["host", "path"], "left"
    )
