"""Tests for URL rules and the underlying Bloom filters. The URLs are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stridelake.llm.bloom import build_cascade, build_filter
from stridelake.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows

RULES = [
    ("net", "/", "block"),
    ("Example.net", "/en/", "allow"),
    ("b.org", "/x", "allow"),
    ("org", "/xyz", "block"),
    ("any.test", None, "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    (None, "/", "block"),
    ("com", "no-slash", "block"),
    ("com", "/", "maybe"),
]
# Each case is an input URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "HTTP://WWW.Example.NET/en/É?q=/",
        "www.example.net",
        "/en/É",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/#/en/", "net", "/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://b.org/xyz", "b.org", "/xyz", "b.org/x", "allow"),
    ("x://É.any.test", "É.any.test", "", "any.test", "block"),
    ("http://both.test/", "both.test", "/", "both.test/", "block"),
    ("http://a.com/go://b.net/", "a.com", "/go://b.net/", None, "allow"),
    ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def run_url_filter(spark, urls: list, rules: list[tuple], **options):
    pages_df = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return apply_url_rules(pages_df, rules_df, **options).select(
        "url", "host", "path", "rule", "verdict"
    )


@pytest.mark.parametrize(("max_filter_bytes", "joins"), [(2**20, False), (0, True)])
def test_url_rules_match_expected_rows_with_and_without_join(
    spark, max_filter_bytes, joins
):
    result_df = run_url_filter(
        spark, [case[0] for case in CASES], RULES, max_filter_bytes=max_filter_bytes
    )
    assert_same_rows(result_df, CASES)
    assert (
        "Join" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == joins


def test_url_rules_match_brute_force_with_high_first_level_false_positive_rate(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        labels, letters = (rng.choices("abcdef", k=rng.randint(1, 3)) for _ in range(2))
        return ".".join(labels), "/" + "".join(letters)

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(400)
    }
    expected = []
    for host, path in (generate_host_and_path() for _ in range(2000)):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        rule_and_verdict = longest_match and "".join(longest_match), rules.get(
            longest_match, "block"
        )
        expected.append((f"http://{host}{path}", host, path, *rule_and_verdict))
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    urls = [case[0] for case in expected]
    assert_same_rows(
        run_url_filter(spark, urls, rule_rows, default="block", first_error_rate=0.4),
        expected,
    )


def test_handles_empty_rules_and_empty_pages(spark):
    assert run_url_filter(spark, ["a://b/c"], []).collect() == [
        ("a://b/c", "b", "/c", None, "allow")
    ]
    assert run_url_filter(spark, [], RULES).collect() == []


def test_bloom_cascade_is_exact_over_universe_despite_first_level_false_positives(
    spark,
):
    universe_df = spark.range(50_000).select(col("id").cast("string").alias("key"))
    cascade = build_cascade(
        universe_df.filter("key % 10 = 0"), universe_df, first_error_rate=0.2
    )
    keys = pa.array(map(str, range(50_000)))
    expected = [n % 10 == 0 for n in range(50_000)]
    assert len(cascade.levels) > 2 and cascade.levels[0].contains(keys).sum() > 10_000
    assert cascade.contains(keys).tolist() == expected


def test_size_capped_bloom_filter_has_no_false_negatives(spark):
    keys_df = spark.range(5_000).select(col("id").cast("string").alias("key"))
    bloom = build_filter(keys_df, 5_000, max_bytes=64)
    assert (
        bloom.words.nbytes == 64
        and bloom.contains(pa.array(map(str, range(5_000)))).all()
    )
