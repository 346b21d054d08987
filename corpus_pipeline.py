"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on what the stage before has
kept; ``run`` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsight.llm.language_id import drop_unidentified, learn_languages
from botsight.llm.near_duplicates import keep_one_of_each
from botsight.llm.packing import pack, token_pieces
from botsight.llm.personal_data import label_by_patterns, learn_tagger, mask_documents
from botsight.llm.queries import vocabulary_file
from botsight.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language of the corpus: without text, without letters, or ambiguous."""
    return drop_unidentified(docs, learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return mask_documents(docs, learn_tagger(label_by_patterns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4,096 tokens."""
    return pack(token_pieces(docs, vocabulary_file("word_bpe_49k.json")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
