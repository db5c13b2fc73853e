"""Mix sources to target weights by systematic sampling.

Every source gets a share of the mixture by weight, at most ``max_repeats`` times its own size.
Its documents are laid out by size; each has the same expected number of copies, and one random
offset per source decides where the running total of expected copies crosses a whole number: the
document is taken once per crossing.  Laying documents out by size keeps the words taken within
about one document of the target.

The running total needs each document's rank in its source.  Documents are range-partitioned by
(source, size, id), so a source that holds a third of all rows is spread over many tasks; a rank is
the row's place in its partition plus the count of its source's rows in earlier partitions, which is
one row per partition and source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.words import word_count
from railyard.operators.ranking import numbered
from railyard.sources.tables import table_path
from railyard.storage import checkpointed

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mixture as a share of all words.
MIXTURE = 1.5
#: No source is repeated more often than this.
MAX_REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mixture: float = MIXTURE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from one row per source (``source``, ``source_size``).

    Sources share the mixture by weight; what a source cannot take, because it would be repeated
    more than ``max_repeats`` times, goes to the others by weight.  Sorted by the level (words per
    unit of weight) at which they fill up, the sources that fill up are a prefix, so the common level
    of the rest follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * float(max_repeats)
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
              .withColumn("full_at", cap / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything) * float(mixture)))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    # A source that stays below its cap fixes the level of all that follow it.
    levels = ranked.withColumn("level", F.when(level < F.col("full_at"), level))
    common = F.first("level", ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, 0))
    return levels.select("source", "source_size", F.coalesce(F.least(common * F.col("weight"), cap), cap)
                         .alias("target"))


def _offset(source: Column, seed: int) -> Column:
    """The source's random offset in [0, 1), the same in every run with one seed."""
    return F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 20)) / float(1 << 20)


def mixture_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, mixture: float = MIXTURE,
                 max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Copies to take of each document (``doc_id``, ``text``, ``source``).

    Returns one row per input row: ``doc_id, source, size, source_size, target, copies``.  NULL text
    has size 0; NULL is a source of its own.  Rows with equal ids are separate documents.  An empty
    table gives an empty plan.
    """
    sized = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
             .repartitionByRange(F.col("source").asc_nulls_last(), "size", "doc_id")
             .sortWithinPartitions(F.col("source").asc_nulls_last(), "size", "doc_id"))
    # The id holds the partition in its upper bits and the place in the partition in the lower 33.
    placed = checkpointed(sized.withColumn("place", F.monotonically_increasing_id())
                          .withColumn("part", F.shiftright("place", 33)), "mixture")
    runs = placed.groupBy("source", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"),
                                                F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, mixture, max_repeats)
    starts = (runs.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first"))
              .select("source", "part", "start").alias("s")
              .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("s.source", "part", "start", "source_size", "target"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("place") + F.col("start")
    offset = _offset(F.col("p.source"), seed)
    crossed = F.floor(expected * (rank + 1) + offset) - F.floor(expected * rank + offset)
    return (placed.alias("p")
            .join(starts.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.part") == F.col("s.part")))
            .select("doc_id", "p.source", "size", "source_size", "target",
                    F.least(crossed, F.ceil(expected)).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mixture, each repeated as often as it is taken; columns stay as they are.

    Rows that share an id and a source share the copies planned for them: each takes its even part, and what is
    left goes to the first of them in order of text, so that as many rows come out as the plan says.
    """
    plan = mixture_plan(docs, **settings)
    per_id = (plan.groupBy("doc_id", "source").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
              .filter("copies > 0").alias("p"))
    # The row travels in one column, so that none of its names can clash with those made here.
    given = docs.select(F.struct("*").alias("given")).alias("d")
    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    planned = given.join(per_id, same("d.given", "p")).select("given", "doc_id", "source", "copies", "rows")
    shared = numbered(planned.filter("rows > 1").withColumn("order", F.xxhash64("given.text")),
                      [F.asc(c) for c in ("source", "doc_id", "order")], "place").alias("s")
    firsts = shared.groupBy("doc_id", "source").agg(F.min("place").alias("first")).alias("f")
    turn = F.col("place") - F.col("first")
    part = F.floor(F.col("copies") / F.col("rows")) + F.when(turn < F.col("copies") % F.col("rows"), 1).otherwise(0)
    taken = (planned.filter("rows = 1").select("given", F.col("copies").cast("int").alias("times"))
             .unionByName(shared.join(firsts, same("s", "f")).select("given", part.cast("int").alias("times"))))
    return (taken.filter("times > 0").select("given", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select("given.*"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mixture takes of every document, with its source's size and target."""
    plan = mixture_plan(spark.read.parquet(table_path(tables, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
