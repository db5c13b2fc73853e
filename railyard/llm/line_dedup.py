"""Delete later copies of line runs that repeat within or across documents.

A document is a sequence of line ids.  Prefix doubling names its runs: a run of one line is named by the
line, a run of 2, 4, 8… lines by the names of its halves, and one of a length between by the longest such
run at its start and the run of the lines left.  Runs with one name are equal, which are the suffixes that
share so long a prefix; all but the first of them, by document id and place, are copies.  A longer repeated
run goes as the union of the runs in it that hold enough words.  The first copy of every line stays.

Naming stays within a document and is an array expression; equal runs of all documents meet in one
aggregation that keeps a single row per name before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.words import WORD
from railyard.sources.tables import table_path
from railyard.storage import checkpointed

#: A repeated run counts if it holds this many words; shorter ones repeat by chance.
MIN_WORDS = 5


def _words_up_to(line: Column, most: int) -> Column:
    """The line's number of words, or ``most`` if there are more; long lines are not read to the end."""
    many = line.rlike(rf"^[\x20\x09-\x0D]*(?:{WORD}[\x20\x09-\x0D]+){{{most - 1}}}[^\x20\x09-\x0D]")
    return F.when(many, F.lit(most)).otherwise(F.regexp_count(line, F.lit(WORD)))


def named_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """The runs of each document to compare: ``doc_id, text_hash, name, at, size``.

    They hold enough words.  A run that still does without its first line, and without its last, is left out, as
    these two shorter runs stand for it.
    """
    keys = ("doc_id", "text_hash")
    runs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"), lambda line, i: F.struct(
            F.xxhash64(line).alias("name"), _words_up_to(line, min_words).alias("words"), i.alias("at"))).alias("runs_1"))
    runs = runs.withColumn("runs_1", F.transform("runs_1", lambda r: F.struct(
        r["name"].alias("name"), r["words"].alias("words"), r["words"].alias("first"), r["words"].alias("last"), r["at"].alias("at"))))
    longest = 1 << (min_words - 1).bit_length()
    # Each step is a column of its own, so that it is computed once.
    for size in range(2, longest + 1):
        start = 1 << (size - 1).bit_length() - 1
        rest = F.col(f"runs_{size - start}")
        later = F.slice(rest, start + 1, F.greatest(F.size(rest) - start, F.lit(0)))
        both = F.zip_with(f"runs_{start}", later, lambda a, b: F.struct(
            F.when(a.isNotNull() & b.isNotNull(), F.xxhash64(a["name"], b["name"])).alias("name"),
            (a["words"] + b["words"]).alias("words"), a["first"].alias("first"), b["last"].alias("last"), a["at"].alias("at")))
        runs = runs.select("*", F.filter(both, lambda r: r["name"].isNotNull()).alias(f"runs_{size}"))

    def chosen(size: int) -> Column:
        enough = F.filter(f"runs_{size}", lambda r: (r["words"] >= min_words) & (
            (r["words"] - r["first"] < min_words) | (r["words"] - r["last"] < min_words)))
        return F.transform(enough, lambda r: F.struct(r["name"].alias("name"), r["at"].alias("at"), F.lit(size).alias("size")))

    return runs.select(*keys, F.inline(F.concat(*map(chosen, range(1, longest + 1)))))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies per document (``doc_id`` and ``text_hash``): ``runs``, a list of structs ``at, size``."""
    runs = checkpointed(named_runs(docs, min_words), "runs")
    place = F.struct("doc_id", "text_hash", "at")
    # The count of places, not of rows: a row that is stored twice is no copy of itself.
    first = (runs.groupBy("name", "size").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter("first != last").select("name", "size", "first"))
    # Written, so that the join shuffles both sides anew and Spark can split a very common line's partition.
    first = checkpointed(first, "first-runs")
    later = runs.join(first, ["name", "size"]).filter(place != F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "size")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, count: str | None = None) -> DataFrame:
    """``docs`` without later copies of repeated line runs; with ``count``, a column of that name tells how many
    lines went.

    Documents are ordered by ``doc_id``, NULL first; rows with one id and one text are one document; blank
    lines stay unless they lie inside a repeated run.  NULL and empty texts stay as they are, so does every
    other column, and an empty table stays empty.
    """
    # All columns but the text travel in one, so that none can clash with those made here.
    given = docs.select("text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("given")).alias("d")
    found = repeated_lines(docs, min_words).alias("r")
    joined = given.join(found, F.col("d.given.doc_id").eqNullSafe(F.col("r.doc_id"))
                        & (F.xxhash64("d.text") == F.col("r.text_hash")), "left")
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["at"], r["at"] + r["size"] - 1))))
    step = joined.select("text", "given", gone.alias("gone"))
    # A list of one gives the lines a name, so that the text is split once and lines are found by position.
    kept = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i)))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.element_at(kept, 1), "\n"))
    columns = [text.alias("text") if c == "text" else F.col("given")[c].alias(c) for c in docs.columns]
    if count:
        columns.append(F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(count))
    return step.select(*columns)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's lines removed as later copies, and what is left of its text."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    left = drop_repeated_lines(docs, count="n_removed_lines")
    return left.select("doc_id", "n_removed_lines", F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("kept_sha256"))
