"""End-to-end tests for the queries and the corpus pipeline. The injected texts are synthetic."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stridelake.catalog import get_module_queries, read_reference_sql
from stridelake.llm import queries
from stridelake.llm.pii_patterns import PATTERN_KINDS
from stridelake.llm.token_ids import packed_ids, get_tokenizer_path
from tests.llm.corpus import lowercase_words, prose
from tests.llm.test_byte_pairs import VOCABULARY_FILES, coders
from tests.llm.test_multi_index import brute_force
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import TEXT_CORRUPTIONS
from tests.llm.test_toxicity import make_toxic_text
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples

QUERIES = get_module_queries(queries)
TABLES = ("documents", "labels", "embeddings", "pages")


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def empty_corpus(sample_store, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_store}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if read_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, sample_store, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_store}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(read_reference_sql(QUERIES[name]))
        result_df = QUERIES[name](spark, sample_store)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "label"), [("quality_classifier", "quality"), ("toxicity", "toxic")]
)
def test_held_out_accuracy_in_both_classes(spark, sample_store, name, label):
    data_dir = str(Path(sample_store).with_name("sf0.1"))
    true_labels = column_by_id(data_dir, "labels", label)
    rows = rows_of(QUERIES[name](spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    for value in (0, 1):
        test_rows = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == value
        ]
        assert np.mean([row["predicted"] == value for row in test_rows]) >= 0.9


def test_nearest_neighbours_meet_recall_target(spark, sample_store):
    vectors = column_by_id(sample_store, "embeddings", "embedding")
    expected = brute_force(vectors, [id_ for id_ in vectors if id_ % 100 == 0])
    actual = collect_sorted_tuples(
        queries.query_nearest_neighbours(spark, sample_store), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert (
        np.mean([(query_id, id_) in actual for query_id, _, id_, _ in expected]) >= 0.9
    )


def test_byte_pair_round_trip_digests_match_reference(spark, sample_store):
    expected, (_, reference_encoder) = [], coders(VOCABULARY_FILES[0])
    for id_, text in column_by_id(sample_store, "documents", "text").items():
        ids = reference_encoder.encode_ordinary(text)
        digests = [
            hashlib.sha256(value).hexdigest()
            for value in (packed_ids(ids), text.encode())
        ]
        expected.append((id_, len(ids), *digests))
    assert_same_rows(queries.query_byte_pair_round_trip(spark, sample_store), expected)


def test_shards_are_balanced_and_contain_every_document(spark, sample_store):
    shards_df = queries.query_shards(spark, sample_store)
    texts = column_by_id(sample_store, "documents", "text").items()
    expected = [
        (id_, len(text.encode()) + 1, zlib.crc32(text.encode())) for id_, text in texts
    ]
    assert_same_rows(shards_df.select("doc_id", "size", "text_crc32"), expected)
    sizes = [size for _, size in shards_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)


def test_packed_sequence_count_is_within_one_percent_of_lower_bound(
    spark, sample_store
):
    packed_df = queries.query_sequence_packing(spark, sample_store)
    assert (
        validate_and_count_sequences(packed_df, 1024)
        <= 1.01 * packed_df.groupBy().sum("length").first()[0] / 1024
    )


def test_piece_checksums_match_token_ids(spark, sample_store):
    expected = []
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for id_, text in column_by_id(sample_store, "documents", "text").items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            expected.append(
                (id_, piece, zlib.crc32(packed_ids(ids[max(end - 1024, 0) : end])))
            )
    packed_df = queries.query_sequence_packing(spark, sample_store)
    assert_same_rows(packed_df.select("doc_id", "piece", "ids_crc32"), expected)


def test_language_model_excludes_held_out_fold_from_training(spark, sample_store):
    texts = column_by_id(sample_store, "documents", "text")
    tokens_by_id = {id_: [*lowercase_words(text), None] for id_, text in texts.items()}
    held_out = {id_: zlib.crc32(b"%d" % id_) % 5 == 1 for id_ in texts}
    train_counts = Counter(
        token
        for id_, tokens in tokens_by_id.items()
        if not held_out[id_]
        for token in tokens
    )
    total, expected = train_counts.total(), []
    for id_, tokens in tokens_by_id.items():
        counts = np.array([train_counts[token] for token in tokens])
        unigram_score = np.log10(
            (counts + 0.5) / (total + 0.5 * (len(train_counts) + 1))
        ).sum()
        token_stats = len(tokens), np.count_nonzero(counts), total
        expected.append((id_, held_out[id_], *token_stats, float(unigram_score)))
    scores_df = queries.query_language_model_scores(spark, sample_store)
    assert_same_rows(scores_df.drop("score"), expected)


def test_personal_data_finds_all_pattern_matches_with_few_false_positives(
    spark, sample_store
):
    texts = column_by_id(sample_store, "documents", "text")
    false_positives = 0
    for row in queries.query_personal_data(spark, sample_store).collect():
        spans = reference_spans(text := texts.pop(row.doc_id))
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert ("secret:" in row.spans) == ('token = "' in text.lower())
        false_positives += bool(row.spans) and not (spans or "secret:" in row.spans)
    assert not texts and false_positives <= 2


def test_pipeline_deduplicates_and_packs_clean_documents(spark, tmp_path):
    clean = [prose(seed, 60 + seed % 7 * 150) for seed in range(200)]
    duplicates = [*clean[:10], *[f"{text} postscript" for text in clean[10:20]]]
    toxic = [make_toxic_text(seed, 100, 5) for seed in range(200, 260)]
    low_quality = [TEXT_CORRUPTIONS[seed % 4](prose(seed)) for seed in range(260, 340)]
    groups = [(clean + duplicates, 1, 0), (toxic, 1, 1), (low_quality, 0, 0)]
    texts, quality, toxicity = zip(
        *[(text, *labels) for group, *labels in groups for text in group]
    )
    ids = {"doc_id": range(len(texts))}
    documents = pa.table(ids | {"text": texts, "score": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    labels = pa.table(ids | {"quality": quality, "toxic": toxicity})
    pq.write_table(labels, tmp_path / "labels.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row["doc_id"] for row in rows_of(packed_df)} == set(range(200))
    assert validate_and_count_sequences(packed_df, 1024) < packed_df.count()


def test_every_stage_handles_edge_case_rows(spark, sample_store, odd_documents):
    *filters, (_, last_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filters:
        filtered_df = stage(spark, odd_documents, sample_store)
        assert filtered_df.dtypes == odd_documents.dtypes
        assert (
            set()
            < set(collect_sorted_tuples(filtered_df))
            <= set(collect_sorted_tuples(odd_documents))
        )
    packed_df = last_stage(spark, odd_documents, sample_store)
    assert packed_df.filter("piece = 0").count() == odd_documents.count()
