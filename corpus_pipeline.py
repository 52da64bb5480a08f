"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage consumes the full output of the previous stage. The filtering stages drop rows without
changing the schema or values, and the classifiers train on the labelled documents in their own
input. Null text is treated as empty, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm.near_duplicates import drop_near_duplicates
from stridelake.llm.packing import pack
from stridelake.llm.quality_classifier import fit_quality_classifier
from stridelake.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    tokenize_into_chunks,
    read_training_labels,
)
from stridelake.llm.toxicity import fit_toxicity_model
from stridelake.sources.folders import staging_area


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Keep all if there are no labels."""
    return fit_toxicity_model(
        docs, read_training_labels(spark, sf_dir, "toxic")
    ).keep_clean(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    return fit_quality_classifier(
        docs, read_training_labels(spark, sf_dir, "quality")
    ).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    ``doc_id`` is the only input column retained.
    """
    return pack(tokenize_into_chunks(docs), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the documents, staging intermediate results in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    with staging_area(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir)
