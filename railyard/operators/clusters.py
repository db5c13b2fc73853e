"""Clusters of the same physical station across feeds.

Stops are linked when their reduced names are equal and their grid cells
(coordinates × 1000, rounded half-to-even) differ by at most one in each
coordinate; clusters are the connected components of those links.

To stay linear in the data, stops sharing a (name, cell) are first collapsed
into one node — they are trivially connected, and a crowded cell would
otherwise emit all pairs of its stops.  Each node then has at most eight
neighbour cells, found by an equi-join on shifted cell keys, and components
are labelled by min-label propagation with pointer jumping.  Each round is
written out, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import config
from railyard.functions.text import reduce_stop_name
from railyard.functions.values import grid_cell, plain_number, prefixed
from railyard.operators.ranking import numbered
from railyard.storage import checkpointed

_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def station_nodes(stops_first: DataFrame, decimals: int = config.GRID_DECIMALS) -> DataFrame:
    """(dataset_id, stop_id, pid, name, cell_lat, cell_lon) of named, located stops."""
    lat = plain_number(F.col("stop_lat"))
    lon = plain_number(F.col("stop_lon"))
    return (stops_first.where(F.col("stop_name").isNotNull())
            .select("dataset_id", "stop_id",
                    prefixed(F.col("dataset_id"), F.col("stop_id")).alias("pid"),
                    reduce_stop_name(F.col("stop_name")).alias("name"),
                    grid_cell(lat, decimals).alias("cell_lat"), grid_cell(lon, decimals).alias("cell_lon"))
            .where(F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull()))


def _cells(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("name", "cell_lat", "cell_lon").agg(F.min("pid").alias("cell_id"))


def _edges(cells: DataFrame) -> DataFrame:
    shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    probes = cells.select("name", (F.col("cell_lat")).alias("a_lat"), F.col("cell_lon").alias("a_lon"),
                          F.col("cell_id").alias("src"), F.explode(shifts).alias("s"))
    probes = probes.select("name", "src", (F.col("a_lat") + F.col("s.dx")).alias("cell_lat"),
                           (F.col("a_lon") + F.col("s.dy")).alias("cell_lon"))
    return probes.join(cells, ["name", "cell_lat", "cell_lon"]).select("src", F.col("cell_id").alias("dst"))


def connected_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id of each vertex's component, by min-label propagation.

    Each round takes the smallest label among a vertex and its neighbours, then
    jumps to the label's own label, which halves long chains; rounds stop when
    no label changes.
    """
    labels = checkpointed(vertices.select("id", F.col("id").alias("label")), "cluster-labels")
    while True:
        from_neighbours = (edges.join(labels.withColumnRenamed("id", "src"), "src")
                           .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("nl")))
        step = (labels.join(from_neighbours, "id", "left")
                .select("id", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (step.join(step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left")
                  .select("id", F.least("label", F.coalesce("ll", "label")).alias("label")))
        new = checkpointed(jumped, "cluster-labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            return labels


def station_clusters(stops_first: DataFrame, decimals: int = config.GRID_DECIMALS) -> DataFrame:
    """(dataset_id, stop_id, cluster_id): cluster_id is the smallest prefixed stop id of the cluster."""
    nodes = checkpointed(station_nodes(stops_first, decimals), "cluster-nodes")
    cells = checkpointed(_cells(nodes), "cluster-cells")
    labels = connected_labels(cells.select(F.col("cell_id").alias("id")), checkpointed(_edges(cells), "cluster-edges"))
    with_cell = nodes.join(cells, ["name", "cell_lat", "cell_lon"])
    return (with_cell.join(labels.withColumnRenamed("id", "cell_id"), "cell_id")
            .select("dataset_id", "stop_id", F.col("label").alias("cluster_id")))


def clusters_report(clusters: DataFrame, pairs: DataFrame, modes: DataFrame, aggregates: DataFrame) -> DataFrame:
    """What each cluster of one physical station gathers, ranked where local and aggregate feeds repeat each other.

    ``pairs`` and ``modes`` are the station-route pairs and route labels of a day, ``aggregates`` the ids of regional
    aggregate feeds (``dataset_id``).  Frequencies are not summed, since feeds repeat the same service.
    """
    served = (pairs.join(modes.select("dataset_id", "route_id", "label"), ["dataset_id", "route_id"])
              .groupBy("dataset_id", F.col("station_id").alias("stop_id"))
              .agg(F.max("freq_ppm_max").alias("freq"), F.collect_set("label").alias("labels")))
    marked = aggregates.select("dataset_id").distinct().withColumn("is_aggregate", F.lit(True))
    rows = clusters.join(served, ["dataset_id", "stop_id"], "left").join(marked, "dataset_id", "left")
    report = rows.groupBy("cluster_id").agg(
        F.count("*").alias("n_stops"), F.array_sort(F.collect_set("dataset_id")).alias("datasets"),
        F.size(F.collect_set(F.when(F.col("is_aggregate"), F.col("dataset_id")))).cast("long").alias("n_aggregate_feeds"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("labels")))).alias("modes"),
        F.coalesce(F.max("freq"), F.lit(0)).cast("long").alias("freq_ppm_max"))
    report = checkpointed(report.withColumn("n_local_feeds", F.size("datasets") - F.col("n_aggregate_feeds")), "clusters")
    repeated = report.where("n_local_feeds > 0 AND n_aggregate_feeds > 0")
    ranks = numbered(repeated.select("cluster_id", "freq_ppm_max", F.size("datasets").alias("n_feeds")),
                     [F.desc("freq_ppm_max"), F.desc("n_feeds"), F.asc("cluster_id")], "duplicate_rank")
    return (report.join(ranks.select("cluster_id", "duplicate_rank"), "cluster_id", "left")
            .select("cluster_id", "n_stops", "datasets", "n_local_feeds", "n_aggregate_feeds", "modes", "freq_ppm_max",
                    "duplicate_rank"))
