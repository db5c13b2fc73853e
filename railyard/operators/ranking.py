"""Number all rows of a table in a stated order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.storage import checkpointed


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order`` from 1 on, as column ``name``.

    Rows are dealt into ranges of the order and sorted there; a row's number is its place in its range plus the rows
    of the ranges before it, and only those counts, one per range, are summed up in one place.  Ties are numbered in
    any order.
    """
    laid_out = checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                            .withColumn(name, F.monotonically_increasing_id()), "numbered")
    # The upper bits of the id name the partition, the lower 33 count its rows.
    part = F.shiftright(name, 33)
    before = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid_out.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    numbers = laid_out.alias("r").join(starts.alias("s"), F.shiftright(f"r.{name}", 33) == F.col("s.part"))
    place = F.col(f"r.{name}").bitwiseAND((1 << 33) - 1) + F.col("s.start") + 1
    return numbers.select(*[place.alias(c) if c == name else F.col(f"r.{c}") for c in laid_out.columns])
