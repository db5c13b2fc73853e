"""Exact duplicates: of equal texts, the row with the largest id stays.

Texts are compared by the SHA-256 of their normalised form.  A text with very many copies would send all of
them to one task, so frequent digests are found first, by one Misra-Gries pass whose summary holds at most
``1 / support`` digests and misses none above that share of the rows.  An exact count confirms them and picks
the row of each that stays; this table, bounded like the summary, is broadcast, and copies are judged where they
are read.  What is left has small groups and is shuffled by digest as usual.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.sources.tables import table_path
from railyard.storage import checkpointed

#: Digests of more than this share of all rows are frequent; Spark's summary takes no less.
SUPPORT = 1e-4


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of the text with A-Z lower-cased and nothing else changed; NULL counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


def frequent_winners(rows: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The largest ``place`` and the number of rows of each frequent ``digest``: ``digest, winner, group_size``.

    Holds every digest above the share ``support`` of the rows and no other, so at most ``1 / support`` rows.
    """
    suspects = rows.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    counted = (rows.join(F.broadcast(suspects), "digest")
               .groupBy("digest").agg(F.max("place").alias("winner"), F.count("*").alias("group_size")))
    return checkpointed(counted.filter(F.col("group_size") > support * rows.count()), "frequent-texts")


def copy_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """What becomes of every row of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  NULL and empty texts are
    equal to each other; a NULL id is smaller than any other; of repeated rows, or rows that share id and text,
    exactly one stays; other columns are ignored; an empty table gives an empty one.
    """
    marked = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row"))
    # Written out, so that row numbers stay the same however often the digests are read.
    rows = checkpointed(marked.select("digest", F.struct("doc_id", "row").alias("place")), "text-digests")
    winners = frequent_winners(rows, support)
    frequent = rows.join(F.broadcast(winners), "digest")
    copies = Window.partitionBy("digest")
    others = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
              .withColumns({"winner": F.max("place").over(copies), "group_size": F.count("*").over(copies)}))
    return frequent.unionByName(others).select(
        "place.doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("winner")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, whatever their names.

    Rules for NULL, empty and repeated rows are those of ``copy_groups``; of rows that share id and text but
    differ elsewhere, any one stays.  Copies of frequent texts are removed before the texts are shuffled.
    """
    rows = docs.select(F.struct("*").alias("given"), text_digest(docs["text"]).alias("digest"),
                       F.struct(docs["doc_id"]).alias("place"))
    digests = checkpointed(rows.select("digest", "place"), "text-digests")
    winners = F.broadcast(frequent_winners(digests, support))
    left = (rows.join(winners, "digest", "left")
            .filter(F.col("winner").isNull() | (F.col("place") == F.col("winner"))))
    best = Window.partitionBy("digest").orderBy(F.desc("place"))
    return left.withColumn("turn", F.row_number().over(best)).filter("turn = 1").select("given.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the document that stands for its text, and whether it stays."""
    return copy_groups(spark.read.parquet(table_path(tables, "documents")))
