"""Small test corpora and pure-Python reference tokenization helpers. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sha vé or den bi ul po ña sti ga".split()
VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for b in _SYLLABLES for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "score label key row shard slot first_slot kept count node rejected_by n_words component_id"
    " keys size lot sequence_id offset host path rule verdict cell block rank training"
).split()


def prose(seed: int, length: int = 80) -> str:
    sampled_words = random.Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=length)
    return " ".join(
        word + ".\n" * (i % 17 == 16) for i, word in enumerate(sampled_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One",
    "two words",
    "É é ß İ 漢字 😀 no\u00a0break wide\u3000 space\u2003\n\x1c\x85 \x00 end ",
    "a\nb\na\n \n \na\r\n\na\n",
    "it's <|endoftext|> 12,5%  #1 $ & | * don't\n\n\n  I'LL",
    "a b c d e f g h " * 2 + "x a b c d e f g",
    "again " * 40,
    "x" * 5_000,
    prose(1),
    prose(1),
    prose(2, 30_000),
]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs default to a sequence from 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def make_labels_df(
    spark: SparkSession, labels: list, ids: list | None = None
) -> DataFrame:
    ids = pa.array(range(len(labels)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "label": pa.array(labels, pa.int32())})
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'own' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"]]
    )
