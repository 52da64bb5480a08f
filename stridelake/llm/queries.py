"""Queries that run each operator on a corpus directory with production settings.

The directory contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` Parquet tables.
Vocabulary files are read from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)

from stridelake.llm.byte_pairs import BytePairCodec, read_ranks
from stridelake.llm.language_model import SubwordModel, count_words, score_documents
from stridelake.llm.multi_index import build_multi_index
from stridelake.llm.near_duplicates import near_duplicate_groups
from stridelake.llm.packing import tokenize_and_split, pack
from stridelake.llm.pii import fit_pii_tagger
from stridelake.llm.pii_examples import bootstrap_examples
from stridelake.llm.pii_patterns import PATTERN_KINDS
from stridelake.llm.quality_classifier import MIN_QUALITY, fit_quality_classifier
from stridelake.llm.quality_rules import (
    REPETITIVE,
    TOO_SHORT,
    apply_cascade,
    plan_cascade,
)
from stridelake.llm.sharding import assign_shards, text_size
from stridelake.llm.tasks import text_bytes
from stridelake.llm.token_ids import ID_TYPE, get_tokenizer_path
from stridelake.llm.toxicity import MAX_TOXICITY, fit_toxicity_model
from stridelake.llm.url_filter import ALLOW, BLOCK, apply_url_rules

FOLDS = 5
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
SHARDS = 8
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
QUERY_ID_STEP = 100
# Each rule is (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``FOLDS``, is ``fold``. False for null."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read one column of ``labels`` as (doc_id, label), excluding the held-out fold."""
    labels = read_table(spark, corpus_dir, "labels").filter(
        ~in_fold(CLASSIFIER_TEST_FOLD)
    )
    return labels.select("doc_id", col(name).alias("label"))


def tokenize_into_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into chunks that fit a training sequence."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    return tokenize_and_split(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def _predict_with_threshold(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    held_out = in_fold(CLASSIFIER_TEST_FOLD).alias("held_out")
    scored = documents.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def query_quality_classifier(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train on the quality labels and predict each document's probability of being high quality."""
    documents = read_table(spark, corpus_dir, "documents")
    classifier = fit_quality_classifier(
        documents, read_training_labels(spark, corpus_dir, "quality")
    )
    return _predict_with_threshold(documents, classifier.score(), MIN_QUALITY)


def query_language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under the subword and word-frequency models."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    counts = count_words(documents, training=~held_out)
    subword_model = SubwordModel.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    return score_documents(documents, subword_model.adapted_to(counts), counts).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def query_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to slots in eight byte-balanced shards, co-locating identical texts."""
    doc_stats = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        xxhash64(text_bytes("text")).alias("text_hash"),
    )
    return assign_shards(doc_stats, SHARDS, col("text_hash"), col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def query_nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of those with ids divisible by 100."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    neighbours = build_multi_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def query_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def query_byte_pair_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(
        spark, read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    round_trip = codec.round_trip()
    return read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (length(round_trip["ids"]) / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2(round_trip["ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def query_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train on the toxicity labels and predict each document's toxicity probability by passage."""
    documents = read_table(spark, corpus_dir, "documents")
    model = fit_toxicity_model(
        documents, read_training_labels(spark, corpus_dir, "toxic")
    )
    return _predict_with_threshold(documents, model.score(), MAX_TOXICITY)


def query_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic measures and whether it passes the quality rule cascade."""
    documents = read_table(spark, corpus_dir, "documents")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_cascade(
        documents, plan_cascade(documents, report=measures), report=measures
    )
    base_failed = TOO_SHORT.rejects(evaluated) | REPETITIVE.rejects(evaluated)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def query_sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its checksum."""
    chunks = tokenize_into_chunks(read_table(spark, corpus_dir, "documents"))
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def query_url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    verdicts = apply_url_rules(read_table(spark, corpus_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def query_personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched spans."""
    documents = read_table(spark, corpus_dir, "documents")
    tagger = fit_pii_tagger(bootstrap_examples(documents))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        matches = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return documents.select("doc_id", tagger.spans().alias("spans")).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
