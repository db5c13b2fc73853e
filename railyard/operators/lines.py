"""Transport modes, principal lines and the merge of route variants per station.

Group-wise picks are aggregations, not windows: a min over a struct whose first
fields are the ordering is combined map-side, so one very large group never has
to sit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.values import mode_category, mode_label, mode_priority


def route_modes(pairs: DataFrame) -> DataFrame:
    """Mode label and priority of each (feed, route) served on the day."""
    routes = pairs.select("dataset_id", "route_id", "route_type", "ligne_ad").distinct()
    label = mode_label(mode_category(F.col("route_type")), F.col("ligne_ad"))
    return routes.select("dataset_id", "route_id", "route_type", label.alias("label"),
                         mode_priority(label).alias("priority"))


def best_per_group(df: DataFrame, keys, order) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order``, a list of (column, descending).

    Descending keys must be numeric.  NULL keys form one group, as in SQL grouping.
    """
    keys = list(keys)
    sort_fields = []
    for i, (c, desc) in enumerate(order):
        sort_fields.append((-F.col(c) if desc else F.col(c)).alias(f"_o{i}"))
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields, *[F.col(c) for c in payload])).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in payload]).select(*df.columns)


def principal_line(pairs_named: DataFrame, by_agency: bool = False) -> DataFrame:
    """Among routes of a feed sharing a short name, keep those of the best-priority mode.

    The best priority is taken over all stations of the feed, so a tram 'A'
    removes bus 'A' everywhere.  Routes without a short name are dropped.
    """
    keys = ["dataset_id", "route_short_name"] + (["agency_id"] if by_agency else [])
    named = pairs_named.where(F.col("route_short_name").isNotNull())
    best = named.groupBy(*keys).agg(F.min("priority").alias("_best"))
    return (named.join(best, keys)
            .where(F.col("priority") == F.col("_best")).drop("_best"))


def station_line_pick(lines: DataFrame) -> DataFrame:
    """One row per (feed, short name, reduced station name, station): the highest frequency,
    ties broken by the smallest route id."""
    return best_per_group(lines, ["dataset_id", "route_short_name", "stop_name_red", "station_id"],
                          [("freq_ppm_max", True), ("route_id", False)])


def rare_mode_relabel(rows: DataFrame, share: float = config.RARE_MODE_SHARE,
                      column: str = "route_type") -> DataFrame:
    """Relabel 'non renseigné' as 'autres' when strictly rarer than ``share`` of all rows.

    The two counts come from one aggregate evaluated as a scalar subquery, so
    the decision costs one extra pass and no join.
    """
    unknown = F.col(column) == config.UNKNOWN_MODE
    exact = "decimal(38,10)"
    stats = rows.agg((F.count_if(unknown).cast(exact) < F.lit(str(share)).cast(exact) * F.count("*"))
                     .alias("rare"))
    rare = stats.scalar()
    return rows.withColumn(column, F.when(unknown & rare, F.lit(config.OTHER_MODE)).otherwise(F.col(column)))
