"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is written as Parquet and read back
as the next stage's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.llm import line_dedup, mixing, near_duplicates, quality, word_bpe
from railyard.llm.token_counts import read_vocabulary
from railyard.sources.tables import table_path
from railyard.storage import checkpointed


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject documents that the quality rules find unlike clean prose."""
    return quality.clean_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Delete later copies of repeated line runs from the texts."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or thin out the documents of each source to reach its share of the mixture."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    vocabulary = read_vocabulary(word_bpe.VOCABULARY)
    return word_bpe.decode_ids(word_bpe.encode_texts(docs, vocabulary), vocabulary)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents found under ``tables``."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
